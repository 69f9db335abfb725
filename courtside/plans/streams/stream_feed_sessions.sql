WITH gaps AS (
    SELECT *, epoch_us(logged_at) - epoch_us(lag(logged_at) OVER (PARTITION BY game_key ORDER BY logged_at)) AS gap
    FROM (SELECT DISTINCT game_key, seq, logged_at FROM plays)
)
SELECT game_key, min(logged_at) AS started_at, max(logged_at) AS ended_at, count(*) AS n_plays,
    min(seq) AS min_seq, max(seq) AS max_seq
FROM (SELECT *, count(*) FILTER (gap > 180000000) OVER (PARTITION BY game_key ORDER BY logged_at) AS session_no FROM gaps)
GROUP BY game_key, session_no
