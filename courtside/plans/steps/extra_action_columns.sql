-- uses: measured_plays
SELECT game_key, (21 + row_number() OVER (PARTITION BY game_key ORDER BY action))::INTEGER AS col_pos, action
FROM measured_plays WHERE word = '' AND action <> '교체' GROUP BY game_key, action
