-- uses: fetches, current_markup, page_headers, page_table_cells, read_cells
SELECT page_id, reason, cell_pos, game_key, tab
FROM (
    SELECT page_id, 'not_loaded' AS reason, -1 AS cell_pos FROM fetches WHERE NOT loaded
    UNION ALL
    SELECT page_id, 'no_header', -1 FROM page_headers WHERE home_team || away_team || date_text IS NULL
    UNION ALL
    SELECT page_id, 'no_table', -1 FROM current_markup m
    WHERE if(view_name = 'boxscore',
        (SELECT count(DISTINCT side || kind) FROM page_table_cells c WHERE c.game_key = m.game_key) < 4,
        NOT regexp_matches(markup, '(?s)class="relay">.*?<tbody>'))
    UNION ALL
    SELECT page_id, fault, cell_pos FROM read_cells WHERE origin = 'page' AND fault IS NOT NULL
)
JOIN game_pages USING (page_id)
