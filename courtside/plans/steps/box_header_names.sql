-- uses: named_cells
SELECT DISTINCT game_key, side, kind, col_pos::INTEGER AS col_pos, top, sub,
    CASE header_name WHEN 'No' THEN 'Starting' WHEN 'No No.1' THEN 'No' ELSE header_name END AS sheet_name
FROM named_cells
