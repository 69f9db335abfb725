-- uses: paired_lines
SELECT game_key, side, row_pos, has_roster, has_stats, cell['No'] AS starting, cell['No No.1'] AS jersey_no,
    cell['Name'] AS player, cell['MIN'] AS stat_min, cell['PTS'] AS stat_pts
FROM paired_lines
JOIN (
    SELECT game_key, side, row_pos, bool_or(kind = 'roster') AS has_roster, bool_or(kind = 'stats') AS has_stats
    FROM box_rows GROUP BY 1, 2, 3
) USING (game_key, side, row_pos)
