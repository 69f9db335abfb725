-- uses: measured_plays
SELECT regexp_replace(game_key, '[0-9]+$', '') AS season_key,
    to_timestamp(floor(epoch(logged_at) / 300) * 300) AS window_start,
    count(*) AS n_plays, count(DISTINCT game_key) AS n_games, sum(points)::BIGINT AS points,
    count(*) FILTER (NOT regexp_full_match(clock, '\d\d:\d\d')) AS bad_clocks
FROM measured_plays GROUP BY 1, 2
