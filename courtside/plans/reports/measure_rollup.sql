-- uses: countable_plays
SELECT * FROM (
    SELECT
        CASE grouping(season_key, game_key, period, player) WHEN 15 THEN 'team_all' WHEN 7 THEN 'team_season'
            WHEN 3 THEN 'team_game' WHEN 1 THEN 'team_period' WHEN 2 THEN 'player_game' ELSE 'player_period' END AS grain,
        team, season_key, game_key, period, player,
        sum(COLUMNS('^(points|f[gt].*|assists|rebounds|dunks|steals|blocks|fouls|good_defense|turnovers)$'))::BIGINT AS '\1'
    FROM countable_plays
    GROUP BY team, GROUPING SETS ((), (season_key), (season_key, game_key), (season_key, game_key, period),
        (season_key, game_key, player), (season_key, game_key, period, player))
)
WHERE grain LIKE 'team%' OR player IS NOT NULL
