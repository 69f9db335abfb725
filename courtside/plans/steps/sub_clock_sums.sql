-- uses: scoped_plays, playing_time
SELECT game_key, scope, team, player, count(*) FILTER (sub = 'IN') AS ins, count(*) FILTER (sub = 'OUT') AS outs,
    sum(t) FILTER (sub = 'IN')::BIGINT AS in_sum, sum(t) FILTER (sub = 'OUT')::BIGINT AS out_sum, seconds_played
FROM (
    SELECT *, CASE WHEN regexp_full_match(clock, '\d\d:\d\d') THEN clock[1:2]::INTEGER * 60 + clock[4:5]::INTEGER END AS t
    FROM scoped_plays
)
JOIN playing_time USING (game_key, scope, team, player)
GROUP BY ALL
