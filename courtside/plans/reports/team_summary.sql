-- uses: countable_plays
WITH totals AS (
    SELECT game_key, coalesce(period, 'TOTAL') AS scope, team,
        sum(COLUMNS('^(points|f[gt].*|assists|rebounds|dunks|steals|blocks|fouls|good_defense|turnovers)$'))::BIGINT AS '\1'
    FROM countable_plays
    GROUP BY game_key, team, ROLLUP (period)
), labelled AS (
    SELECT *, list_transform([[fg2_made, fg2_missed], [fg3_made, fg3_missed], [fg_made, fg_missed], [ft_made, ft_missed]],
        lambda s: printf('%.1f%% (%d/%d)', round_even(1000 * s[1] / greatest(s[1] + s[2], 1), 0) / 10, s[1], s[1] + s[2])
    ) AS labels
    FROM totals
)
SELECT game_key, scope, team, row_number() OVER (PARTITION BY game_key ORDER BY scope, team)::INTEGER AS row_no,
    points, labels[1] AS fg2_label, labels[2] AS fg3_label, labels[3] AS fg_label, labels[4] AS ft_label,
    assists, rebounds, dunks, steals, blocks, fouls, good_defense, turnovers
FROM labelled
