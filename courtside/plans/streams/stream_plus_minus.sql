-- uses: plus_minus
SELECT game_key, team, player, plus_minus, coalesce(arg_max(sub, seq) FILTER (sub IN ('IN', 'OUT')) = 'IN', false) AS on_court
FROM plus_minus JOIN plays USING (game_key, team, player)
WHERE scope = 'TOTAL'
GROUP BY 1, 2, 3, 4
