SELECT game_key, crawl_id FROM recrawled_plays
QUALIFY row_number() OVER (PARTITION BY game_key ORDER BY crawled_at DESC, crawl_id DESC) = 1
