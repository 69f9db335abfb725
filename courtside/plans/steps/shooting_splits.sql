-- uses: countable_plays
SELECT *, round_even(1000 * made / greatest(made + missed, 1), 0) / 10 AS pct,
    printf('%.1f%% (%d/%d)', pct, made, made + missed) AS label
FROM (
    SELECT season_key, team, player, shot, sum(m)::BIGINT AS made, sum(x)::BIGINT AS missed
    FROM (
        SELECT *, unnest(['fg2', 'fg3', 'fg', 'ft']) AS shot, unnest([fg2_made, fg3_made, fg_made, ft_made]) AS m,
            unnest([fg2_missed, fg3_missed, fg_missed, ft_missed]) AS x
        FROM countable_plays WHERE player IS NOT NULL
    )
    GROUP BY ALL
)
