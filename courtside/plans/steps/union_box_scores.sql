-- uses: box_cells = all_box_cells, game_headers = all_box_headers, season_box_scores
SELECT * FROM season_box_scores
