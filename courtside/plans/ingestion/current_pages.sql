-- uses: fetches
SELECT game_key, view_name, page_id, fetched_at, count(*) OVER (PARTITION BY game_key, view_name) AS fetches
FROM fetches
WHERE view_name IS NOT NULL
QUALIFY loaded
    AND row_number() OVER (PARTITION BY game_key, view_name ORDER BY loaded DESC, fetched_at DESC, page_id DESC) = 1
