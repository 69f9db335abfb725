-- One row per header of every box-score row.
SELECT game_key, side, kind, row_pos, col_pos, headers[col_pos + 1].top AS top, headers[col_pos + 1].sub AS sub,
    cells[col_pos + 1] AS cell_text
FROM (SELECT *, generate_subscripts(headers, 1) - 1 AS col_pos FROM (SELECT DISTINCT * FROM box_rows))
