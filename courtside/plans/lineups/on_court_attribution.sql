-- uses: scoped_plays
SELECT s.game_key, s.scope, s.seq, m.team, m.player, if(m.team = s.team, s.points, -s.points) AS signed_points
FROM scoped_plays s JOIN scoped_plays m ON m.game_key = s.game_key AND m.scope = s.scope AND m.seq < s.seq
WHERE s.points > 0 AND NOT s.moves AND m.moves AND m.player IS NOT NULL
GROUP BY s.game_key, s.scope, s.seq, s.team, s.points, m.team, m.player
HAVING arg_max(m.sub, m.seq) = 'IN'
