-- uses: read_cells
SELECT game_key, period, cell_pos, team, clock, message FROM read_cells
WHERE origin = 'table' AND message <> '' AND has_header AND fault IS NULL
