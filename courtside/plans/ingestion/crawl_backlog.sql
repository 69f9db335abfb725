-- uses: game_manifest, fetches
SELECT season_key, game_no, view_name, game_key, url, count(page_id) AS failed_fetches, max(fetched_at) AS last_fetched_at
FROM (SELECT *, unnest(['boxscore', '1Q', '2Q', '3Q', '4Q', 'OT']) AS view_name FROM game_manifest)
LEFT JOIN fetches USING (game_key, view_name)
GROUP BY season_key, game_no, view_name, game_key, url
HAVING count(*) FILTER (loaded) = 0 AND (view_name <> 'OT' OR count(page_id) > 0)
