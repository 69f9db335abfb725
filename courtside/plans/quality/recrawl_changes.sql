-- uses: newest_crawls
SELECT game_key, period, clock, team, player, action, sub, other, crawl_id,
    count(logged_at) AS old_count, count(crawled_at) AS new_count
FROM (
    SELECT * FROM plays JOIN newest_crawls USING (game_key)
    UNION BY NAME
    SELECT * FROM recrawled_plays JOIN newest_crawls USING (game_key, crawl_id)
)
GROUP BY ALL
HAVING old_count <> new_count
