-- uses: stored_headers = game_headers, listed_box_headers
SELECT * FROM stored_headers UNION ALL BY NAME SELECT * FROM listed_box_headers
