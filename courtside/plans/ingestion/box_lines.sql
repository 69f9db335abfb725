-- uses: paired_lines, game_headers
SELECT game_key, side, row_pos, season_key,
    min(year_text) OVER (PARTITION BY season_key) || '-' || max(year_text) OVER (PARTITION BY season_key) AS season,
    day_text AS date_text, if(side = 'home', home_team, away_team) AS team,
    cell['No'] AS starting, cell['No No.1'] AS jersey_no, cell['Name'] AS player,
    cell['MIN'] AS stat_min, cell['PTS'] AS stat_pts, cell['2P M'] AS stat_2p_m, cell['2P A'] AS stat_2p_a,
    cell['3P M'] AS stat_3p_m, cell['3P A'] AS stat_3p_a, cell['FT M'] AS stat_ft_m, cell['FT A'] AS stat_ft_a,
    cell['REB OFF'] AS stat_reb_off, cell['REB DEF'] AS stat_reb_def, cell['REB TOT'] AS stat_reb_tot,
    cell['AST'] AS stat_ast, cell['TO'] AS stat_to, cell['STL'] AS stat_stl, cell['BLK'] AS stat_blk,
    cell['PF'] AS stat_pf, cell['DK'] AS stat_dk, cell['GD'] AS stat_gd, cell['FB'] AS stat_fb
FROM paired_lines
JOIN (SELECT *, nullif(regexp_extract(day_text, '^[0-9]{4}'), '') AS year_text FROM game_headers) USING (game_key)
