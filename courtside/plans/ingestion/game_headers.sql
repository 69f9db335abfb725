SELECT game_key, regexp_replace(game_key, '[0-9]+$', '') AS season_key, home_team, away_team,
    left(date_text, 10) AS day_text,
    CASE WHEN regexp_full_match(day_text, '\d{4}\.\d\d\.\d\d') THEN try_strptime(day_text, '%Y.%m.%d')::DATE END
        AS game_date
FROM games
