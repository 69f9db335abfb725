-- What each action word counts for. The row for '' stands for every other action.
SELECT word,
    CASE word WHEN '2점슛성공' THEN 2 WHEN '덩크슛성공' THEN 2 WHEN '3점슛성공' THEN 3 WHEN '자유투성공' THEN 1 ELSE 0 END AS points,
    (word = '2점슛시도')::INTEGER AS fg2_missed,
    (word IN ('2점슛성공', '덩크슛성공'))::INTEGER AS fg2_made,
    (word = '3점슛시도')::INTEGER AS fg3_missed,
    (word = '3점슛성공')::INTEGER AS fg3_made,
    fg2_missed + fg3_missed AS fg_missed,
    fg2_made + fg3_made AS fg_made,
    (word = '자유투시도')::INTEGER AS ft_missed,
    (word = '자유투성공')::INTEGER AS ft_made,
    (word = '어시스트')::INTEGER AS assists,
    (word IN ('공격리바운드', '수비리바운드'))::INTEGER AS rebounds,
    (word = '덩크슛성공')::INTEGER AS dunks,
    (word = '스틸')::INTEGER AS steals,
    (word = '블록')::INTEGER AS blocks,
    (word = '파울')::INTEGER AS fouls,
    (word = '굿디펜스')::INTEGER AS good_defense,
    (word = '턴오버')::INTEGER AS turnovers,
    (word = '기타파울')::INTEGER AS other_foul
FROM (SELECT unnest([
    '2점슛시도', '2점슛성공', '3점슛시도', '3점슛성공', '자유투시도', '자유투성공', '공격리바운드', '수비리바운드',
    '어시스트', '스틸', '블록', '덩크슛성공', '턴오버', '굿디펜스', '파울', '기타파울', ''
]) AS word)
