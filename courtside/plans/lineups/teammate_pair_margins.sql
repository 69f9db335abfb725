-- uses: segment_sides
SELECT season_key, team, player_a, player_b, count(DISTINCT game_key) AS games, sum(seconds)::BIGINT AS seconds,
    sum(points_for)::BIGINT AS points_for, sum(points_against)::BIGINT AS points_against,
    sum(points_for - points_against)::BIGINT AS plus_minus
FROM (SELECT *, unnest(players) AS player_b FROM (SELECT *, unnest(players) AS player_a FROM segment_sides))
WHERE player_a < player_b
GROUP BY 1, 2, 3, 4
