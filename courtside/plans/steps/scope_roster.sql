-- uses: scoped_plays
SELECT DISTINCT game_key, scope, team, player FROM scoped_plays
