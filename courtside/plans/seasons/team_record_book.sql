-- uses: player_totals
SELECT team, category,
    row_number() OVER (PARTITION BY team, category ORDER BY amount DESC, game_key, player)::INTEGER AS rank_no,
    player, game_key, amount
FROM (
    SELECT *, unnest(['points', 'rebounds', 'assists']) AS category, unnest([points, rebounds, assists]) AS amount
    FROM player_totals WHERE scope = 'TOTAL'
)
QUALIFY rank_no <= 10 AND amount > 0
