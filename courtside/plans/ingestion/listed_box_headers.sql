-- uses: page_headers, game_manifest
SELECT game_key, regexp_replace(game_key, '[0-9]+$', '') AS season_key, home_team, away_team, date_text AS day_text
FROM page_headers
WHERE view_name = 'boxscore' AND home_team || away_team || date_text IS NOT NULL
    AND game_key IN (SELECT game_key FROM game_manifest)
