-- uses: measured_plays, measured_archive
WITH totals AS (
    SELECT is_after, regexp_replace(game_key, '[0-9]+$', '') AS season_key, team, player,
        [count(DISTINCT game_key), sum(points), sum(rebounds), sum(assists), sum(turnovers)]::BIGINT[] AS numbers
    FROM (SELECT false AS is_after, * FROM measured_plays UNION ALL BY NAME SELECT true AS is_after, * FROM measured_archive)
    WHERE other IS NULL AND other_foul = 0 AND player IS NOT NULL
    GROUP BY 1, 2, 3, 4
), compared AS (
    SELECT season_key, team, player,
        CASE WHEN b.numbers IS NULL THEN 'inserted' WHEN a.numbers IS NULL THEN 'deleted'
            WHEN a.numbers = b.numbers THEN 'unchanged' ELSE 'updated' END AS outcome,
        coalesce(a.numbers, [0, 0, 0, 0, 0]) AS n
    FROM (FROM totals WHERE NOT is_after) b FULL JOIN (FROM totals WHERE is_after) a USING (season_key, team, player)
)
SELECT * EXCLUDE (n), n[1] AS games, n[2] AS points, n[3] AS rebounds, n[4] AS assists, n[5] AS turnovers FROM compared
