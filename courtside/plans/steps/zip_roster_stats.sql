-- uses: named_cells
SELECT game_key, side, row_pos, bool_or(kind = 'roster') AS has_roster, bool_or(kind = 'stats') AS has_stats,
    first(cell_text ORDER BY kind, col_pos) FILTER (header_name = 'Name') AS player,
    first(cell_text ORDER BY kind, col_pos) FILTER (header_name = 'PTS') AS stat_pts
FROM named_cells WHERE kind IN ('roster', 'stats') GROUP BY ALL
