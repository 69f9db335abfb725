-- uses: measured_plays
SELECT *, row_number() OVER (PARTITION BY game_key, period ORDER BY seq)
    - row_number() OVER (PARTITION BY game_key, period, team ORDER BY seq) AS island
FROM measured_plays
WHERE fg_made + fg_missed + ft_made + ft_missed + rebounds + turnovers > 0
