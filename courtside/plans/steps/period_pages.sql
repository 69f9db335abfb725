-- uses: fetches
SELECT page_id, game_key, period, fetched_at, loaded FROM fetches WHERE view_name <> 'boxscore'
