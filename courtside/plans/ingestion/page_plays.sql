-- uses: cell_plays
SELECT * EXCLUDE (origin) FROM cell_plays WHERE origin = 'page'
