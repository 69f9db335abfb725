-- uses: segment_sides
SELECT *, 2400 * (on_margin / nullif(on_seconds, 0) - off_margin / nullif(off_seconds, 0)) AS swing_per_40
FROM (
    SELECT season_key, team, player,
        sum(if(list_contains(players, player), seconds, 0))::BIGINT AS on_seconds,
        sum(if(list_contains(players, player), points_for - points_against, 0))::BIGINT AS on_margin,
        sum(if(list_contains(players, player), 0, seconds))::BIGINT AS off_seconds,
        sum(if(list_contains(players, player), 0, points_for - points_against))::BIGINT AS off_margin
    FROM (SELECT DISTINCT game_key, team, unnest(players) AS player FROM segment_sides)
    JOIN segment_sides USING (game_key, team)
    GROUP BY 1, 2, 3
)
