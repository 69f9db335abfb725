-- uses: countable_plays
WITH asked AS (
    SELECT request_id, game_key, player, coalesce(start_q, '1Q') AS q0, coalesce(start_t, '10:00') AS t0,
        coalesce(end_q, '4Q') AS q1, coalesce(end_t, '00:00') AS t1
    FROM range_requests
), totals AS (
    SELECT request_id, team, game_key, player,
        sum(COLUMNS('^(points|f[gt].*|assists|rebounds|dunks|steals|blocks|fouls|good_defense|turnovers)$'))::BIGINT AS '\1'
    FROM asked JOIN countable_plays USING (game_key, player)
    WHERE if(q0 = q1, period = q0 AND clock BETWEEN t1 AND t0,
        (period = q0 AND clock <= t0) OR (period > q0 AND period < q1) OR (period = q1 AND clock >= t1))
    GROUP BY request_id, team, game_key, player
), labelled AS (
    SELECT *, list_transform([[fg2_made, fg2_missed], [fg3_made, fg3_missed], [fg_made, fg_missed], [ft_made, ft_missed]],
        lambda s: printf('%.1f%% (%d/%d)', round_even(1000 * s[1] / greatest(s[1] + s[2], 1), 0) / 10, s[1], s[1] + s[2])
    ) AS labels
    FROM totals
)
SELECT request_id, team, game_key, player,
    points, labels[1] AS fg2_label, labels[2] AS fg3_label, labels[3] AS fg_label, labels[4] AS ft_label,
    assists, rebounds, dunks, steals, blocks, fouls, good_defense, turnovers
FROM labelled
