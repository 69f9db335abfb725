-- uses: scoped_plays
WITH clocks AS (
    SELECT *, CASE WHEN regexp_full_match(clock, '\d\d:\d\d') THEN clock[1:2]::INTEGER * 60 + clock[4:5]::INTEGER END AS t
    FROM scoped_plays WHERE moves AND player IS NOT NULL
), times AS (
    SELECT game_key, scope, team, player,
        CASE WHEN count(DISTINCT sub) = 2 AND count(t) = count(*) THEN sum(if(sub = 'IN', t, -t))::BIGINT END AS seconds_played
    FROM clocks GROUP BY game_key, scope, team, player
)
SELECT *, floor(seconds_played / 60)::BIGINT || ':' || (seconds_played % 60 + 60) % 60 AS time_played FROM times
