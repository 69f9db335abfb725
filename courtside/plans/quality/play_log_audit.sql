WITH timed AS (
    SELECT DISTINCT *,
        CASE WHEN regexp_full_match(clock, '\d\d:\d\d') THEN clock[1:2]::INTEGER * 60 + clock[4:5]::INTEGER END AS t
    FROM plays
), reversals AS (
    SELECT game_key FROM timed WHERE t IS NOT NULL QUALIFY t > lag(t) OVER (PARTITION BY game_key, period ORDER BY seq)
), logs AS (
    SELECT game_key, count(*) AS n_plays,
        (SELECT count(*) FROM plays p WHERE p.game_key = g.game_key) - count(*) AS repeats,
        max(seq) - min(seq) + 1 - count(*) AS missing_seqs, count(DISTINCT team) AS n_teams,
        count(DISTINCT period) FILTER (period IN ('1Q', '2Q', '3Q', '4Q')) AS n_quarters, count(*) - count(t) AS bad_clocks,
        (SELECT count(*) FROM reversals r WHERE r.game_key = g.game_key) AS clock_reversals,
        game_key IN (SELECT game_key FROM games) AS has_header
    FROM timed g GROUP BY game_key
)
SELECT *, has_header AND n_teams = 2 AND n_quarters = 4 AND missing_seqs = 0 AND bad_clocks = 0 AS sound FROM logs
