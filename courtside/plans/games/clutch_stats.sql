-- uses: measured_plays, countable_plays
WITH totals AS (
    SELECT season_key, team, player, count(DISTINCT game_key) AS games,
        sum(COLUMNS('^(points|f[gt].*|assists|rebounds|turnovers)$'))::BIGINT AS '\1'
    FROM countable_plays p
    WHERE player IS NOT NULL AND period IN ('4Q', 'OT')
        AND CASE WHEN regexp_full_match(clock, '\d\d:\d\d') THEN clock[1:2]::INTEGER * 60 + clock[4:5]::INTEGER END <= 300
        AND (SELECT coalesce(sum(if(e.team = p.team, e.points, -e.points)), 0) FROM measured_plays e
             WHERE e.game_key = p.game_key AND e.seq < p.seq AND e.points > 0) BETWEEN -5 AND 5
    GROUP BY season_key, team, player
), labelled AS (
    SELECT *, list_transform([[fg_made, fg_missed], [fg3_made, fg3_missed], [ft_made, ft_missed]],
        lambda s: printf('%.1f%% (%d/%d)', round_even(1000 * s[1] / greatest(s[1] + s[2], 1), 0) / 10, s[1], s[1] + s[2])
    ) AS labels
    FROM totals
)
SELECT season_key, team, player, games, points, assists, rebounds, turnovers,
    labels[1] AS fg_label, labels[2] AS fg3_label, labels[3] AS ft_label
FROM labelled
