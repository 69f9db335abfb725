-- uses: cell_plays
SELECT * EXCLUDE (origin, page_id, game_date) FROM cell_plays WHERE origin = 'table'
