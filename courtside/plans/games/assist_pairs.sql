-- uses: measured_plays
SELECT regexp_replace(a.game_key, '[0-9]+$', '') AS season_key, a.team, a.player AS passer, b.player AS scorer,
    count(*) AS assists, sum(b.points)::BIGINT AS points, count(DISTINCT a.game_key) AS games
FROM (FROM measured_plays WHERE assists = 1) a
ASOF JOIN (FROM measured_plays WHERE fg_made = 1) b
    ON a.game_key = b.game_key AND a.period = b.period AND a.team = b.team AND a.clock = b.clock AND a.seq > b.seq
GROUP BY 1, 2, 3, 4
HAVING bool_and(a.player <> b.player)
