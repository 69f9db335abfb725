-- uses: read_cells
SELECT game_key, period, cell_pos,
    CASE WHEN NOT has_header THEN 'unknown_game'
         WHEN fault IS NOT NULL THEN fault
         WHEN home_text <> '' AND away_text <> '' THEN 'lost_away_text'
         WHEN home_text || away_text <> '' AND NOT regexp_full_match(clock, '\d\d:\d\d') THEN 'bad_clock' END AS reason,
    reason IN ('unknown_game', 'bad_cell', 'bad_substitution') AS rejected, home_text, clock, away_text
FROM read_cells
WHERE origin = 'table' AND reason IS NOT NULL
