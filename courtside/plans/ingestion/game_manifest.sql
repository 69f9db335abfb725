SELECT season_key, game_no::INTEGER AS game_no, season_key || game_no AS game_key, base_url || season_key || game_no AS url
FROM (SELECT *, unnest(generate_series(1, coalesce(n_games, 270))) AS game_no FROM seasons)
