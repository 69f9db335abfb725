-- uses: fetches, game_manifest
SELECT page_id, game_key, fetched_at, loaded
FROM fetches WHERE tab = 'boxscore' AND game_key IN (SELECT game_key FROM game_manifest)
