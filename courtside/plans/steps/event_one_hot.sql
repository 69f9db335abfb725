-- uses: measured_page_plays = undated_plays, event_log_publish
SELECT * EXCLUDE (game_date) FROM event_log_publish
