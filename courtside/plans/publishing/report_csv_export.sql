-- uses: stacked_reports
WITH lines AS (
    SELECT game_key, report, row_no::BIGINT AS line_no, if(report = 'team', 15, 18) AS n_fields,
        concat_ws('|', if(scope = 'TOTAL', '합계', scope), team, player, if(report = 'player', coalesce(time_played, '-'), NULL),
            points, fg2_label, fg3_label, fg_label, ft_label, assists, rebounds, dunks, steals, blocks, fouls,
            good_defense, turnovers, plus_minus) AS line_text
    FROM stacked_reports
)
SELECT * FROM lines
UNION ALL
SELECT DISTINCT game_key, report, 0, n_fields,
    '쿼터|팀|' || if(report = 'player', '선수|시간|', '')
    || '득점|2점슛성공률|3점슛성공률|필드골성공률|자유투성공률|어시스트|리바운드|덩크|스틸|블록|파울|굿디펜스|턴오버'
    || if(report = 'player', '|득점마진', '')
FROM lines
