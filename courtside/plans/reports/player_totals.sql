-- uses: scoped_plays = scoped_countable_plays, plus_minus, playing_time
SELECT *
FROM (
    SELECT game_key, season_key, scope, team, player,
        sum(COLUMNS('^(points|f[gt].*|assists|rebounds|dunks|steals|blocks|fouls|good_defense|turnovers)$'))::BIGINT AS '\1'
    FROM scoped_plays WHERE player IS NOT NULL GROUP BY game_key, season_key, scope, team, player
)
JOIN plus_minus USING (game_key, scope, team, player)
LEFT JOIN playing_time USING (game_key, scope, team, player)
