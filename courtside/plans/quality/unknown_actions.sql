-- uses: measured_plays
SELECT action, count(*) AS n_plays, count(DISTINCT game_key) AS n_games,
    count(DISTINCT regexp_replace(game_key, '[0-9]+$', '')) AS n_seasons,
    min(logged_at) AS first_logged_at, max(logged_at) AS last_logged_at,
    action IN ('쿼터', '팀', '시간', '선수', '기타') AS clashes
FROM measured_plays WHERE word = '' AND action <> '교체' GROUP BY action
