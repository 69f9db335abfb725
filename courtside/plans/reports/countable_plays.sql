-- uses: measured_plays
SELECT *, regexp_replace(game_key, '[0-9]+$', '') AS season_key FROM measured_plays WHERE other IS NULL AND other_foul = 0
