-- uses: game_results
SELECT game_key, season_key, game_date, true AS at_home, home_team AS team, away_team AS opponent,
    home_points AS scored, away_points AS conceded
FROM game_results
UNION ALL
SELECT game_key, season_key, game_date, false, away_team, home_team, away_points, home_points FROM game_results
