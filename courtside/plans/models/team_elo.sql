-- uses: game_results
WITH RECURSIVE schedule AS (
    SELECT *, row_number() OVER (PARTITION BY season_key ORDER BY game_date, game_key) AS n
    FROM game_results WHERE game_date IS NOT NULL
), replay AS (
    SELECT DISTINCT season_key, 0::BIGINT AS n, 0::DOUBLE AS home_before, 0::DOUBLE AS away_before,
        0::DOUBLE AS home_expected, 0::DOUBLE AS shift, MAP {}::MAP(VARCHAR, DOUBLE) AS ratings
    FROM schedule
    UNION ALL
    SELECT s.season_key, s.n, coalesce(ratings[home_team], 1500) AS h, coalesce(ratings[away_team], 1500) AS a,
        1 / (1 + pow(10, (a - h) / 400)) AS e, 20 * ((sign(home_points - away_points) + 1) / 2 - e) AS d,
        map_concat(ratings, map([home_team, away_team], [h + d, a - d]))
    FROM replay r JOIN schedule s ON s.season_key = r.season_key AND s.n = r.n + 1
)
SELECT game_key, season_key, home_team, away_team, home_before, away_before, home_expected,
    home_before + shift AS home_after, away_before - shift AS away_after
FROM schedule JOIN replay USING (season_key, n)
