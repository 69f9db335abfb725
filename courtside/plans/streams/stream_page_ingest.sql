-- uses: page_plays
SELECT game_key, period, cell_pos, page_id, clock, team, player, action, sub, other FROM page_plays
