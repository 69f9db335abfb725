SELECT *,
    CASE WHEN tab = 'boxscore' THEN tab
         WHEN tab = 'commentary' AND period IN ('1Q', '2Q', '3Q', '4Q', 'OT') THEN period END AS view_name,
    coalesce(contains(html, 'id="container"') AND regexp_matches(html, '</html>[\s\v\x85\pZ]*$'), false) AS loaded
FROM game_pages
