-- uses: measured_plays
SELECT regexp_replace(game_key, '[0-9]+$', '') AS season_key, count(DISTINCT game_key) AS n_games, count(*) AS n_plays,
    sum(copies - 1)::BIGINT AS repeats_dropped, sum(points)::BIGINT AS points,
    min(logged_at) AS first_logged_at, max(logged_at) AS last_logged_at
FROM measured_plays JOIN (SELECT game_key, seq, count(*) AS copies FROM plays GROUP BY ALL) USING (game_key, seq)
GROUP BY ALL
