-- uses: measured_plays, game_results
SELECT *, home_points - away_points AS home_lead
FROM (
    SELECT game_key, seq, period, clock, team, points,
        (sum(if(team = home_team, points, 0)) OVER so_far)::BIGINT AS home_points,
        (sum(if(team = away_team, points, 0)) OVER so_far)::BIGINT AS away_points
    FROM measured_plays JOIN game_results USING (game_key)
    WHERE points > 0 AND team IN (home_team, away_team)
    WINDOW so_far AS (PARTITION BY game_key ORDER BY seq)
)
