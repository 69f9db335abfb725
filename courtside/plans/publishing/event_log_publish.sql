-- uses: measured_page_plays
SELECT game_key, seq, game_date, period, team, clock, player,
    nullif(fg2_missed, 0) AS fg2_missed, nullif(fg2_made - dunks, 0) AS fg2_made,
    nullif(fg3_missed, 0) AS fg3_missed, nullif(fg3_made, 0) AS fg3_made,
    nullif(ft_missed, 0) AS ft_missed, nullif(ft_made, 0) AS ft_made,
    if(word = '공격리바운드', 1, NULL) AS off_rebounds, if(word = '수비리바운드', 1, NULL) AS def_rebounds,
    nullif(assists, 0) AS assists, nullif(steals, 0) AS steals, nullif(blocks, 0) AS blocks,
    nullif(dunks, 0) AS dunk_made, nullif(turnovers, 0) AS turnovers, nullif(good_defense, 0) AS good_defense,
    nullif(fouls, 0) AS fouls, nullif(other_foul, 0) AS other_foul,
    sub, other, if(word = '', nullif(action, '교체'), NULL) AS extra_action
FROM measured_page_plays
