-- uses: measured_plays, possessions, team_results
WITH totals AS (
    SELECT game_key, team, sum(points) AS points, sum(fg_made + 0.5::DOUBLE * fg3_made) AS weighted_makes,
        sum(fg_made + fg_missed) AS shots, sum(ft_made + ft_missed) AS free_throws, sum(turnovers) AS turnovers,
        count(*) FILTER (action = '공격리바운드') AS off_rebounds, count(*) FILTER (action = '수비리바운드') AS def_rebounds,
        (SELECT count(*) FROM possessions q WHERE q.game_key = p.game_key AND q.team = p.team) AS n
    FROM measured_plays p GROUP BY game_key, team
)
SELECT season_key, r.team, count(*) AS games, sum(own.n)::BIGINT AS possessions, sum(own.n) / count(*) AS pace,
    100 * sum(own.points) / nullif(sum(own.n), 0) AS off_rating,
    100 * sum(opp.points) / nullif(sum(opp.n), 0) AS def_rating,
    sum(own.weighted_makes) / nullif(sum(own.shots), 0) AS efg_rate,
    sum(own.free_throws) / nullif(sum(own.shots), 0) AS ft_rate,
    sum(own.turnovers) / nullif(sum(own.n), 0) AS turnover_rate,
    sum(own.off_rebounds) / nullif(sum(own.off_rebounds + opp.def_rebounds), 0) AS off_rebound_rate
FROM team_results r
JOIN totals own ON own.game_key = r.game_key AND own.team = r.team
JOIN totals opp ON opp.game_key = r.game_key AND opp.team = r.opponent
GROUP BY 1, 2
