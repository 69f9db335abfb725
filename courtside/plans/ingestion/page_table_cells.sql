-- uses: current_markup
WITH sides AS (
    SELECT game_key, unnest(['home', 'away']) AS side, unnest(string_split(markup, '<div class="box">')[2:3]) AS box
    FROM current_markup WHERE view_name = 'boxscore'
), tables_found AS (
    SELECT game_key, side, unnest(['roster', 'stats']) AS kind, unnest([
        regexp_extract_all(regexp_extract(box, '(?s)class="fixed"><table>(.*?)</table>', 1), '(?s)<tr.*?</tr>'),
        regexp_extract_all(regexp_extract(box, '(?s)class="scroll"><div><table>(.*?)</table>', 1), '(?s)<tr.*?</tr>')
    ]) AS trs
    FROM sides
), rows_found AS (
    SELECT game_key, side, kind, generate_subscripts(trs, 1) AS tr_no,
        regexp_extract_all(unnest(trs), '(?s)<t[dh][ >].*?</t[dh]>') AS tds
    FROM tables_found
), cells AS (
    SELECT game_key, side, kind, tr_no, td_no, contains(td, 'rowspan="2"') AS is_tall,
        nullif(trim(regexp_replace(
            regexp_replace(td, '<[^>]*>', '', 'g').replace('&lt;', '<').replace('&gt;', '>').replace('&amp;', '&'),
            '[\s\v\x85\pZ]+', ' ', 'g')), '') AS cell_text,
        unnest(range(coalesce(try_cast(regexp_extract(td, 'colspan="(\d+)"', 1) AS INTEGER), 1))) AS copy_no
    FROM (SELECT *, generate_subscripts(tds, 1) AS td_no, unnest(tds) AS td FROM rows_found)
), placed AS (
    SELECT *, row_number() OVER in_row - 1 AS col_pos, count(*) FILTER (NOT is_tall) OVER in_row - 1 AS pos_below
    FROM cells
    WINDOW in_row AS (PARTITION BY game_key, side, kind, tr_no ORDER BY td_no, copy_no)
), levels AS (
    SELECT t.game_key, t.side, t.kind, t.col_pos, coalesce(t.cell_text, '') AS top,
        coalesce(if(t.is_tall, t.cell_text, b.cell_text), '') AS bottom
    FROM placed t
    LEFT JOIN placed b ON (b.game_key, b.side, b.kind, b.tr_no, b.col_pos) = (t.game_key, t.side, t.kind, 2, t.pos_below)
    WHERE t.tr_no = 1
), headers AS (
    SELECT *, row_number() OVER (PARTITION BY game_key, side, kind, top, bottom ORDER BY col_pos) - 1 AS repeat_no
    FROM levels
)
SELECT game_key, side, kind, (tr_no - 3)::INTEGER AS row_pos, col_pos::INTEGER AS col_pos, top,
    bottom || if(repeat_no = 0, '', '.' || repeat_no) AS sub, cell_text
FROM rows_found JOIN headers USING (game_key, side, kind) LEFT JOIN placed USING (game_key, side, kind, tr_no, col_pos)
WHERE tr_no > 2
