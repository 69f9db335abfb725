-- uses: team_results
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY team ORDER BY game_date, game_key) AS n,
        row_number() OVER (PARTITION BY team, outcome ORDER BY game_date, game_key) AS n_alike,
        count(*) OVER (PARTITION BY team) AS n_games
    FROM (SELECT *, ['L', 'D', 'W'][sign(scored - conceded) + 2] AS outcome FROM team_results WHERE game_date IS NOT NULL)
)
SELECT team, row_number() OVER (PARTITION BY team ORDER BY min(n))::INTEGER AS streak_no, outcome, count(*) AS games,
    arg_min(game_key, n) AS first_game_key, arg_max(game_key, n) AS last_game_key,
    min(game_date) AS start_date, max(game_date) AS end_date, max(n) = max(n_games) AS ongoing
FROM numbered GROUP BY team, outcome, n - n_alike
