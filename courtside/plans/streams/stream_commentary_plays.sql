-- uses: commentary_plays, action_values
SELECT p.* EXCLUDE (seq), coalesce(points, 0) AS points FROM commentary_plays p LEFT JOIN action_values ON word = action
