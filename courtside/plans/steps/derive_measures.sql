-- uses: measured_plays
SELECT game_key, seq, period, list_position(['1Q', '2Q', '3Q', '4Q', 'OT'], period) AS period_no, clock,
    CASE WHEN regexp_full_match(clock, '\d\d:\d\d') THEN clock[1:2]::INTEGER * 60 + clock[4:5]::INTEGER END AS clock_sec,
    team, nullif(nullif(nullif(COLUMNS('^(player|sub|other)$'), ''), '-'), '0') AS '\1', other_foul,
    COLUMNS('^(points|f[gt].*|assists|rebounds|dunks|steals|blocks|fouls|good_defense|turnovers)$')
FROM measured_plays
