-- uses: box_lines
SELECT season_key, team, player, count(*) AS lines_listed, count(*) FILTER (starting = '*') AS starts,
    count(t) AS lines_played, avg(t) AS avg_seconds,
    avg(CASE WHEN regexp_full_match(stat_pts, '\d{1,9}') THEN stat_pts::BIGINT END) AS avg_points,
    avg(CASE WHEN regexp_full_match(stat_reb_tot, '\d{1,9}') THEN stat_reb_tot::BIGINT END) AS avg_rebounds,
    avg(CASE WHEN regexp_full_match(stat_ast, '\d{1,9}') THEN stat_ast::BIGINT END) AS avg_assists
FROM (
    SELECT *,
        CASE WHEN regexp_full_match(stat_min, '\d\d:\d\d') THEN stat_min[1:2]::INTEGER * 60 + stat_min[4:5]::INTEGER END AS t
    FROM box_lines WHERE player IS NOT NULL
)
GROUP BY 1, 2, 3
