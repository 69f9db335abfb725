-- uses: team_summary, player_summary
SELECT game_key, 'player' AS report, row_no, * EXCLUDE (game_key, row_no) FROM player_summary
UNION ALL BY NAME
SELECT 'team' AS report, * FROM team_summary
