-- uses: team_results
SELECT team, opponent, count(*) AS games, count(*) FILTER (scored > conceded) AS wins,
    count(*) FILTER (scored < conceded) AS losses, avg(scored - conceded) AS avg_margin,
    last(game_key ORDER BY game_date, game_key) FILTER (game_date IS NOT NULL) AS last_game_key, max(game_date) AS last_date
FROM team_results GROUP BY 1, 2
