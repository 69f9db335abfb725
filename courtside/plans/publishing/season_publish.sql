-- uses: season_box_scores
SELECT *, n_rows > 0 AND n_rows = expected_rows AS published, if(published, n_rows, 0) AS stored_rows
FROM (
    SELECT season_key, max(season) AS season, count(DISTINCT game_key) AS games_found, count(game_key) AS n_rows,
        24::BIGINT * coalesce(n_games, 270) AS expected_rows
    FROM seasons LEFT JOIN season_box_scores USING (season_key)
    GROUP BY season_key, n_games
)
