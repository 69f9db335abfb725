-- uses: countable_plays
SELECT *, coalesce(sub IN ('IN', 'OUT'), false) AS moves
FROM (
    SELECT period AS scope, * FROM countable_plays WHERE player IS NOT NULL
    UNION ALL
    SELECT 'TOTAL', * FROM countable_plays
)
