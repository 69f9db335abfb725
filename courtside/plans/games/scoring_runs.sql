-- uses: measured_plays
SELECT game_key, min(seq) AS start_seq, max(seq) AS end_seq, team,
    arg_min(period, seq) AS start_period, arg_min(clock, seq) AS start_clock,
    arg_max(period, seq) AS end_period, arg_max(clock, seq) AS end_clock,
    sum(points)::BIGINT AS points, count(*) AS n_scores, count(DISTINCT player) AS n_scorers
FROM (
    SELECT *, row_number() OVER (PARTITION BY game_key ORDER BY seq)
        - row_number() OVER (PARTITION BY game_key, team ORDER BY seq) AS island
    FROM measured_plays WHERE points > 0
)
GROUP BY game_key, team, island
HAVING sum(points) >= 8
