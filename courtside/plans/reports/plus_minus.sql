-- uses: scoped_plays, on_court_attribution
SELECT game_key, scope, team, player, coalesce(sum(signed_points), 0)::BIGINT AS plus_minus
FROM (SELECT DISTINCT game_key, scope, team, player FROM scoped_plays)
LEFT JOIN on_court_attribution USING (game_key, scope, team, player)
GROUP BY ALL
