-- uses: countable_plays, team_summary
SELECT * EXCLUDE (row_no)
FROM team_summary
JOIN (
    SELECT game_key, coalesce(period, 'TOTAL') AS scope, team, max(seq) AS last_seq
    FROM countable_plays GROUP BY game_key, team, ROLLUP (period)
) USING (game_key, scope, team)
