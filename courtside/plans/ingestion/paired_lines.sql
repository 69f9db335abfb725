-- uses: named_cells
-- The lines that are not footers, with a map from header name to cell.
SELECT game_key, side, row_pos, map(list(header_name), list(cell_text)) AS cell
FROM (
    SELECT * FROM named_cells WHERE kind IN ('roster', 'stats')
    QUALIFY row_number() OVER (PARTITION BY game_key, side, row_pos, header_name ORDER BY kind, col_pos) = 1
)
GROUP BY game_key, side, row_pos
HAVING cell['No'] IS DISTINCT FROM '합계'
