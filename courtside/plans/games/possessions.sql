-- uses: ball_plays
SELECT game_key, row_number() OVER (PARTITION BY game_key ORDER BY min(seq))::INTEGER AS possession_no, period, team,
    min(seq) AS start_seq, max(seq) AS end_seq, arg_min(action, seq) AS first_action, arg_max(action, seq) AS last_action,
    sum(points)::BIGINT AS points, count(*) FILTER (action = '공격리바운드') AS off_rebounds
FROM ball_plays
GROUP BY game_key, period, team, island
