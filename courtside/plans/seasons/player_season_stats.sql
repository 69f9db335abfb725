-- uses: player_totals
WITH totals AS (
    SELECT season_key, team, player, count(*) AS games, count(seconds_played) AS timed_games,
        count(*) FILTER (list_sort([points, rebounds, assists, steals, blocks])[4] >= 10) AS double_doubles,
        sum(seconds_played)::BIGINT AS seconds_played, sum(plus_minus)::BIGINT AS plus_minus,
        sum(COLUMNS('^(points|f[gt].*|assists|rebounds|dunks|steals|blocks|fouls|good_defense|turnovers)$'))::BIGINT AS '\1'
    FROM player_totals WHERE scope = 'TOTAL' GROUP BY season_key, team, player
), labelled AS (
    SELECT *, list_transform([[fg2_made, fg2_missed], [fg3_made, fg3_missed], [fg_made, fg_missed], [ft_made, ft_missed]],
        lambda s: printf('%.1f%% (%d/%d)', round_even(1000 * s[1] / greatest(s[1] + s[2], 1), 0) / 10, s[1], s[1] + s[2])
    ) AS labels
    FROM totals
)
SELECT season_key, team, player, games, timed_games, seconds_played,
    points, labels[1] AS fg2_label, labels[2] AS fg3_label, labels[3] AS fg_label, labels[4] AS ft_label,
    assists, rebounds, dunks, steals, blocks, fouls, good_defense, turnovers, plus_minus,
    points / games AS points_per_game, double_doubles
FROM labelled
