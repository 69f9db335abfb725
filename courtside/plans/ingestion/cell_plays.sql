-- uses: read_cells
SELECT origin, game_key, row_number() OVER (PARTITION BY origin, game_key ORDER BY period, cell_pos DESC) AS seq,
    period, cell_pos, clock, team, player, action, sub, other, page_id, game_date
FROM read_cells
WHERE has_header AND fault IS NULL AND message <> ''
