-- uses: stored_cells = box_cells, page_table_cells
SELECT * FROM stored_cells UNION ALL SELECT * FROM page_table_cells
