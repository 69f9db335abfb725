-- uses: measured_plays
SELECT game_key, seq, period, team, player,
    CASE WHEN sub = 'IN' AND is_on THEN 'repeated_in'
         WHEN sub = 'OUT' AND NOT is_on THEN 'stray_out'
         WHEN sub = 'IN' AND coalesce(last_out < seq, true) THEN 'never_out'
         WHEN sub NOT IN ('IN', 'OUT') THEN 'bad_direction'
         WHEN sub IS NULL AND word <> '' AND NOT is_on THEN 'off_court_play' END AS fault
FROM (
    SELECT *, max(seq) FILTER (sub = 'OUT') OVER (PARTITION BY game_key, period, team, player) AS last_out,
        coalesce(lag(if(sub IN ('IN', 'OUT'), sub, NULL) IGNORE NULLS)
            OVER (PARTITION BY game_key, period, team, player ORDER BY seq), 'OUT') = 'IN' AS is_on
    FROM measured_plays WHERE player IS NOT NULL
)
WHERE fault IS NOT NULL
