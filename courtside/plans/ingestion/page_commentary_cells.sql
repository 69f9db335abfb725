-- uses: current_markup
WITH bodies AS (
    SELECT game_key, view_name AS period,
        regexp_extract_all(regexp_extract(markup, '(?s)class="relay">.*?<tbody>(.*?)</tbody>', 1), '(?s)<td.*?</td>') AS tds
    FROM current_markup WHERE view_name <> 'boxscore'
), cells AS (
    SELECT game_key, period, generate_subscripts(tds, 1) - 1 AS cell_pos, unnest(tds) AS td FROM bodies
), items AS (
    SELECT *, list_transform(regexp_extract_all(td, '(?s)<li>(.*?)</li>', 1), lambda raw:
        regexp_replace(raw, '<[^>]*>', '', 'g').replace('&lt;', '<').replace('&gt;', '>').replace('&amp;', '&')) AS texts
    FROM cells
)
SELECT game_key, period, cell_pos::INTEGER AS cell_pos, len(texts)::INTEGER AS n_items,
    if(n_items = 3, texts[1], NULL) AS home_text,
    if(n_items = 3, texts[2], NULL) AS clock,
    if(n_items = 3, texts[3], NULL) AS away_text
FROM items
