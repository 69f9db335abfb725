-- uses: box_cells = page_table_cells, game_headers = listed_box_headers, box_lines
SELECT game_key, side, row_pos, season_key, season, date_text, team,
    coalesce(COLUMNS('^(starting|jersey_no|player|stat_.*)$'), '-') AS '\1'
FROM box_lines
