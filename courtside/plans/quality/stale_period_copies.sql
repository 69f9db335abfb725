SELECT game_key, period, n_plays, count(*) OVER (PARTITION BY log) AS copies,
    first_value(game_key) OVER source_first AS source_game_key, first_value(period) OVER source_first AS source_period
FROM (
    SELECT game_key, period, count(*) AS n_plays, list([clock, team, player, action, sub, other] ORDER BY seq) AS log
    FROM (SELECT DISTINCT * FROM plays) GROUP BY 1, 2
)
WINDOW source_first AS (PARTITION BY log ORDER BY game_key, period DESC)
QUALIFY copies > 1
