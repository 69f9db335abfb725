-- uses: player_totals, game_headers
SELECT game_key, team, player, game_date, (row_number() OVER career)::INTEGER AS game_no, points,
    avg(points) OVER (career ROWS 4 PRECEDING) AS form_points,
    avg(plus_minus) OVER (career ROWS 4 PRECEDING) AS form_plus_minus,
    (sum(points) OVER career)::BIGINT AS career_points,
    points > coalesce(max(points) OVER (career ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), -1) AS career_high,
    (game_date - lag(game_date) OVER career)::INTEGER AS rest_days
FROM player_totals JOIN game_headers USING (game_key)
WHERE scope = 'TOTAL' AND game_date IS NOT NULL
WINDOW career AS (PARTITION BY team, player ORDER BY game_date, game_key)
