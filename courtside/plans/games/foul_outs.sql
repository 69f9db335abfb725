-- uses: measured_plays
WITH fifth AS (
    SELECT game_key, team, player, count(*) OVER (PARTITION BY game_key, team, player) AS fouls, seq, period, clock
    FROM measured_plays WHERE action = '파울' AND player IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY game_key, team, player ORDER BY seq) = 5
)
SELECT *, (
    SELECT count(*) FROM measured_plays p
    WHERE p.game_key = f.game_key AND p.team = f.team AND p.player = f.player AND p.seq > f.seq AND p.word <> ''
) AS later_plays
FROM fifth f
