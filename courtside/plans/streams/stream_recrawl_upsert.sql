-- uses: measured_archive
SELECT game_key, crawl_id, count(*) AS n_plays, max(seq) AS last_seq, sum(points)::BIGINT AS points
FROM measured_archive GROUP BY 1, 2
