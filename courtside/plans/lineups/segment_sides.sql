-- uses: measured_plays, game_results, team_results
WITH named AS (
    SELECT p.* FROM measured_plays p JOIN game_results USING (game_key)
    WHERE player IS NOT NULL AND team IN (home_team, away_team)
), moves AS (
    SELECT *, CASE WHEN regexp_full_match(clock, '\d\d:\d\d') THEN clock[1:2]::INTEGER * 60 + clock[4:5]::INTEGER END AS t
    FROM named WHERE sub IN ('IN', 'OUT')
), spans AS (
    SELECT game_key, period, seq AS start_seq, lead(seq, 1, 9223372036854775807) OVER in_period AS end_seq,
        greatest(t - lead(t, 1, 0) OVER in_period, 0)::BIGINT AS seconds
    FROM moves WINDOW in_period AS (PARTITION BY game_key, period ORDER BY seq)
), sides AS (
    SELECT s.*, season_key, at_home, r.team, sum(if(p.team = r.team, points, 0))::BIGINT AS points_for,
        sum(if(p.team <> r.team, points, 0))::BIGINT AS points_against
    FROM spans s JOIN team_results r USING (game_key)
    LEFT JOIN named p ON p.game_key = s.game_key AND p.period = s.period AND p.seq > start_seq AND p.seq < end_seq
    GROUP BY ALL
), on_court AS (
    SELECT s.game_key, start_seq, team, player
    FROM spans s JOIN moves m ON m.game_key = s.game_key AND m.period = s.period AND m.seq <= start_seq
    GROUP BY ALL HAVING arg_max(sub, seq) = 'IN'
)
SELECT sides.*, coalesce(players, []) AS players
FROM sides
LEFT JOIN (SELECT game_key, start_seq, team, list(player ORDER BY player) AS players FROM on_court GROUP BY ALL)
    USING (game_key, start_seq, team)
WHERE seconds + points_for + points_against > 0
