-- uses: running_score, game_results
WITH changes AS (
    SELECT game_key, seq, home_lead * lag(home_lead) OVER (PARTITION BY game_key ORDER BY seq) < 0 AS changed
    FROM running_score WHERE home_lead <> 0
)
SELECT game_key, count(*) FILTER (changed) AS lead_changes, count(*) FILTER (home_lead = 0) AS times_tied,
    greatest(max(home_lead), 0) AS largest_home_lead, greatest(-min(home_lead), 0) AS largest_away_lead,
    CASE winner WHEN home_team THEN largest_away_lead WHEN away_team THEN largest_home_lead END AS comeback
FROM game_results LEFT JOIN running_score USING (game_key) LEFT JOIN changes USING (game_key, seq)
GROUP BY game_key, winner, home_team, away_team
