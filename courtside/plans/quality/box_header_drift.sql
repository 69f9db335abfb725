-- uses: named_cells
SELECT season_key, kind, header_name, count(DISTINCT game_key) AS games_with, games_total,
    min(col_pos)::INTEGER AS min_col_pos, max(col_pos)::INTEGER AS max_col_pos,
    games_with = games_total AND min_col_pos = max_col_pos AS stable
FROM (SELECT *, regexp_replace(game_key, '[0-9]+$', '') AS season_key FROM named_cells)
JOIN (
    SELECT regexp_replace(game_key, '[0-9]+$', '') AS season_key, kind, count(DISTINCT game_key) AS games_total
    FROM box_rows GROUP BY 1, 2
) USING (season_key, kind)
GROUP BY season_key, kind, header_name, games_total
