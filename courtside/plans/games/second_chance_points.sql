-- uses: ball_plays, possessions
WITH second_chances AS (
    SELECT game_key, team, sum(points) AS after_rebounds
    FROM ball_plays p
    WHERE EXISTS (
        FROM ball_plays r
        WHERE r.game_key = p.game_key AND r.period = p.period AND r.team = p.team AND r.island = p.island
            AND r.seq < p.seq AND r.action = '공격리바운드')
    GROUP BY ALL
)
SELECT game_key, team, sum(points)::BIGINT AS points, sum(off_rebounds)::BIGINT AS off_rebounds,
    coalesce(max(after_rebounds), 0)::BIGINT AS second_chance_points,
    sum(if(won_by = '턴오버', points, 0))::BIGINT AS points_off_turnovers
FROM (SELECT *, lag(last_action) OVER (PARTITION BY game_key, period ORDER BY start_seq) AS won_by FROM possessions)
LEFT JOIN second_chances USING (game_key, team)
GROUP BY game_key, team
