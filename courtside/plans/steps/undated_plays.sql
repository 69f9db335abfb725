-- uses: measured_plays
SELECT *, NULL::DATE AS game_date FROM measured_plays
