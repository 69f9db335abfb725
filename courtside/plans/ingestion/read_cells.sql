-- uses: page_commentary_cells, page_headers
-- Every commentary cell with the play it tells of; origin says whether it is from a page or the table of cells.
WITH cells AS (
    SELECT DISTINCT 'table' AS origin, game_key, period, cell_pos, home_text, clock, away_text, home_team, away_team,
        home_team IS NOT NULL AS has_header, NULL::BIGINT AS page_id, NULL::DATE AS game_date
    FROM commentary_cells LEFT JOIN games USING (game_key)
    UNION ALL
    SELECT 'page', c.game_key, period, cell_pos, home_text, clock, away_text, home_team, away_team,
        home_team || away_team || date_text IS NOT NULL, page_id, game_date
    FROM page_commentary_cells c JOIN page_headers h ON h.game_key = c.game_key AND h.view_name = c.period
), split AS (
    SELECT *, if(home_text <> '', home_text, away_text) AS message, if(home_text <> '', home_team, away_team) AS team,
        string_split(regexp_replace(replace(message, '5반칙', ''), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), ' ') AS tokens,
        if(len(tokens) > 1, tokens[-1], NULL) AS token,
        if(contains(token, '교체'), string_split(token, '('), NULL) AS halves
    FROM cells
)
SELECT *,
    if(len(tokens) > 1, array_to_string(tokens[:-2], ' '), NULL) AS player,
    coalesce(halves[1], if(token = '파울자유투', '파울', token)) AS action,
    left(halves[2], -1) AS sub,
    if(len(tokens) = 1, regexp_replace(message, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), NULL) AS other,
    CASE WHEN home_text || clock || away_text IS NULL THEN 'bad_cell' WHEN len(halves) <> 2 THEN 'bad_substitution' END
        AS fault
FROM split
