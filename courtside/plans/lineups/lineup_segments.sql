-- uses: segment_sides
SELECT game_key, start_seq, h.period,
    coalesce(array_to_string(h.players, '|'), '') AS home_lineup, coalesce(array_to_string(a.players, '|'), '') AS away_lineup,
    len(h.players)::INTEGER AS home_size, len(a.players)::INTEGER AS away_size,
    h.seconds, h.points_for AS home_points, a.points_for AS away_points
FROM segment_sides h JOIN segment_sides a USING (game_key, start_seq)
WHERE h.at_home AND NOT a.at_home
