-- uses: newest_crawls
SELECT game_key, seq, period, clock, team, player, action, sub, other, crawl_id
FROM recrawled_plays JOIN newest_crawls USING (game_key, crawl_id)
UNION
SELECT game_key, seq, period, clock, team, player, action, sub, other, NULL
FROM plays WHERE game_key NOT IN (SELECT game_key FROM newest_crawls)
