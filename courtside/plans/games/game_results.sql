-- uses: measured_plays, game_headers
SELECT game_key, season_key, game_date, home_team, away_team,
    sum(points) FILTER (team = home_team)::BIGINT AS home_points,
    sum(points) FILTER (team = away_team)::BIGINT AS away_points,
    CASE WHEN home_points > away_points THEN home_team WHEN away_points > home_points THEN away_team END AS winner,
    bool_or(period = 'OT' AND team IN (home_team, away_team)) AS overtime
FROM game_headers JOIN measured_plays USING (game_key)
WHERE home_team <> away_team
GROUP BY game_key, season_key, game_date, home_team, away_team
HAVING home_points + away_points IS NOT NULL
