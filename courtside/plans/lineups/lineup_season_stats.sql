-- uses: segment_sides
SELECT season_key, team, array_to_string(players, '|') AS lineup, count(DISTINCT game_key) AS games,
    sum(seconds)::BIGINT AS seconds, sum(points_for)::BIGINT AS points_for, sum(points_against)::BIGINT AS points_against,
    2400 * sum(points_for - points_against) / nullif(sum(seconds), 0) AS net_per_40
FROM segment_sides WHERE len(players) = 5 GROUP BY 1, 2, 3
