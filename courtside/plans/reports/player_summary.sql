-- uses: player_totals
WITH labelled AS (
    SELECT *, list_transform([[fg2_made, fg2_missed], [fg3_made, fg3_missed], [fg_made, fg_missed], [ft_made, ft_missed]],
        lambda s: printf('%.1f%% (%d/%d)', round_even(1000 * s[1] / greatest(s[1] + s[2], 1), 0) / 10, s[1], s[1] + s[2])
    ) AS labels
    FROM player_totals
)
SELECT game_key, scope, team, player,
    row_number() OVER (PARTITION BY game_key ORDER BY scope, team, points DESC, plus_minus DESC, player)::INTEGER AS row_no,
    seconds_played, time_played,
    points, labels[1] AS fg2_label, labels[2] AS fg3_label, labels[3] AS fg_label, labels[4] AS ft_label,
    assists, rebounds, dunks, steals, blocks, fouls, good_defense, turnovers, plus_minus
FROM labelled
