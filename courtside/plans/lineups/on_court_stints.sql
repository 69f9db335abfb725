-- uses: scoped_plays
WITH changes AS (
    SELECT * FROM scoped_plays WHERE moves AND player IS NOT NULL
    QUALIFY sub <> lag(sub, 1, 'OUT') OVER (PARTITION BY game_key, scope, team, player ORDER BY seq)
), stints AS (
    SELECT game_key, scope, seq AS in_seq, team, player,
        lead(seq) OVER own AS out_seq, clock AS in_clock, lead(clock) OVER own AS out_clock
    FROM changes
    WINDOW own AS (PARTITION BY game_key, scope, team, player ORDER BY seq)
    QUALIFY sub = 'IN'
)
SELECT t.*, sum(if(s.team = t.team, points, 0))::BIGINT AS points_for,
    sum(if(s.team <> t.team, points, 0))::BIGINT AS points_against
FROM stints t
LEFT JOIN (FROM scoped_plays WHERE points > 0 AND NOT moves) s
    ON s.game_key = t.game_key AND s.scope = t.scope AND s.seq > in_seq AND s.seq < coalesce(out_seq, 9223372036854775807)
GROUP BY ALL
