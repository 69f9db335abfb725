-- uses: current_markup
WITH found AS (
    SELECT page_id, game_key, view_name, list_transform(
        [regexp_extract(markup, '(?s)class="home"><div><h6>(.*?)</h6>', 1),
         regexp_extract(markup, '(?s)class="away"><div><h6>(.*?)</h6>', 1),
         regexp_extract(markup, 'class="path">.*?</span></li><li><span>(.*?)</span>', 1)],
        lambda raw: nullif(trim(regexp_replace(
            regexp_replace(raw, '<[^>]*>', '', 'g').replace('&lt;', '<').replace('&gt;', '>').replace('&amp;', '&'),
            '[\s\v\x85\pZ]+', ' ', 'g')), '')) AS texts
    FROM current_markup
)
SELECT page_id, game_key, view_name, texts[1] AS home_team, texts[2] AS away_team, left(texts[3], 10) AS date_text,
    CASE WHEN regexp_full_match(date_text, '\d{4}\.\d\d\.\d\d') THEN try_strptime(date_text, '%Y.%m.%d')::DATE END
        AS game_date
FROM found
