-- uses: team_results
WITH records AS (
    SELECT season_key, team, count(*) FILTER (scored > conceded) AS wins, count(*) FILTER (scored < conceded) AS losses,
        count(*) FILTER (scored = conceded) AS draws, count(*) FILTER (scored > conceded AND at_home) AS home_wins,
        sum(scored)::BIGINT AS points_for, sum(conceded)::BIGINT AS points_against, wins / count(*) AS win_rate
    FROM team_results GROUP BY 1, 2
)
SELECT season_key, team,
    rank() OVER (PARTITION BY season_key ORDER BY win_rate DESC, points_for - points_against DESC)::INTEGER AS rank_no,
    * EXCLUDE (season_key, team)
FROM records
