-- uses: paired_lines, box_lines
WITH lines AS (
    SELECT * FROM box_lines JOIN paired_lines USING (game_key, side, row_pos)
), layouts AS (
    SELECT season_key, coalesce(list_sort(list(DISTINCT x) FILTER (x NOT IN ('No', 'No No.1', 'Name'))), []) AS stats
    FROM (SELECT season_key, unnest(map_keys(cell)) AS x FROM lines) GROUP BY season_key
), records AS (
    SELECT season_key, 0::BIGINT AS line_no, ['Starting', 'No', 'Name'] || stats || ['Team', 'Date', 'SEASON'] AS fields
    FROM layouts
    UNION ALL
    SELECT season_key, row_number() OVER (PARTITION BY season_key ORDER BY length(game_key), game_key, side DESC, row_pos),
        [starting, jersey_no, player] || [cell[x] FOR x IN stats] || [team, date_text, season]
    FROM lines JOIN layouts USING (season_key)
)
SELECT season_key, line_no, len(fields)::INTEGER AS n_fields,
    array_to_string([coalesce(x, '-') FOR x IN fields], '|') AS line_text
FROM records
