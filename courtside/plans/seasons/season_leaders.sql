-- uses: player_season_stats
SELECT season_key, category, team, player,
    rank() OVER (PARTITION BY season_key, category ORDER BY total / games DESC)::INTEGER AS rank_no,
    games, total, total / games AS per_game
FROM (
    SELECT *, unnest(['points', 'rebounds', 'assists', 'steals', 'blocks']) AS category,
        unnest([points, rebounds, assists, steals, blocks]) AS total
    FROM (FROM player_season_stats QUALIFY 2 * games >= max(games) OVER (PARTITION BY season_key, team))
)
QUALIFY rank_no <= 10 AND total > 0
