SELECT message, count(*) AS approx_count, (sum(count(*)) OVER ())::BIGINT AS total_messages
FROM (SELECT unnest([home_text, away_text]) AS message FROM (SELECT DISTINCT * FROM commentary_cells))
WHERE message <> ''
GROUP BY message
QUALIFY 1000 * approx_count >= total_messages
