WITH typed AS (
    SELECT DISTINCT game_key, seq, period, team, clock, player, sub, other, list_transform(
        [fg2_missed, fg2_made, fg3_missed, fg3_made, ft_missed, ft_made, off_rebounds, def_rebounds,
         assists, steals, blocks, dunk_made, turnovers, good_defense, fouls, other_foul],
        lambda cell: CASE WHEN coalesce(trim(cell, ' '), '') IN ('', '-') THEN 0
                          WHEN regexp_full_match(trim(cell, ' '), '[0-9]{1,3}(\.0)?') THEN cell::DOUBLE::INTEGER END) AS n
    FROM sheet_rows
    WHERE period <> '' AND team <> '' AND clock <> ''
)
SELECT game_key, seq, period, list_position(['1Q', '2Q', '3Q', '4Q', 'OT'], period) AS period_no, clock,
    CASE WHEN regexp_full_match(clock, '\d\d:\d\d') THEN clock[1:2]::INTEGER * 60 + clock[4:5]::INTEGER END AS clock_sec,
    team,
    if(player IN ('', '-', '0'), NULL, player) AS player,
    if(sub IN ('', '-', '0'), NULL, sub) AS sub,
    if(other IN ('', '-', '0'), NULL, other) AS other,
    n[16] AS other_foul, 2 * (n[2] + n[12]) + 3 * n[4] + n[6] AS points,
    n[1] AS fg2_missed, n[2] + n[12] AS fg2_made, n[3] AS fg3_missed, n[4] AS fg3_made,
    n[1] + n[3] AS fg_missed, n[2] + n[12] + n[4] AS fg_made, n[5] AS ft_missed, n[6] AS ft_made,
    n[9] AS assists, n[7] + n[8] AS rebounds, n[12] AS dunks, n[10] AS steals, n[11] AS blocks,
    n[15] AS fouls, n[14] AS good_defense, n[13] AS turnovers
FROM typed
WHERE list_count(n) = 16
