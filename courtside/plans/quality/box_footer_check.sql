-- uses: named_cells
WITH stats AS (
    SELECT *, row_pos = max(row_pos) OVER (PARTITION BY game_key, side) AS is_footer
    FROM (SELECT DISTINCT * FROM box_rows WHERE kind = 'stats')
), numbers AS (
    SELECT *, CASE WHEN regexp_full_match(cell, '\d{1,9}') THEN cell::BIGINT END AS n
    FROM (SELECT *, generate_subscripts(cells, 1) - 1 AS col_pos, unnest(cells) AS cell FROM stats)
)
SELECT f.game_key, f.side, f.col_pos::INTEGER AS col_pos, header_name AS stat_name, f.n AS footer_value,
    coalesce(sum(p.n), 0)::BIGINT AS player_sum, count(p.cell) - count(p.n) AS bad_cells, player_sum = f.n AS agrees
FROM (FROM numbers WHERE is_footer AND n IS NOT NULL) f
LEFT JOIN named_cells USING (game_key, side, kind, row_pos, col_pos)
LEFT JOIN (FROM numbers WHERE NOT is_footer) p USING (game_key, side, col_pos)
GROUP BY f.game_key, f.side, f.col_pos, header_name, f.n
