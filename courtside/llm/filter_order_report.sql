WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT doc_id, part, concat(
        CASE WHEN len(words) < 200 THEN 'A' END,
        CASE WHEN 100 * len(list_distinct(words)) < 50 * len(words) THEN 'B' END,
        CASE WHEN 100 * len(regexp_extract_all(body, '[A-Z]')) > 2 * length(body) THEN 'C' END,
        CASE WHEN regexp_matches(body, '[#$%&*|]') THEN 'D' END,
        CASE WHEN doc_id > min(doc_id) OVER (PARTITION BY body) THEN 'E' END) AS failed
    FROM texts
), kinds AS (
    SELECT part, failed, count(*) AS n,
        count(*) FILTER (doc_id IN (SELECT doc_id FROM labels WHERE quality = 1)) AS n_good,
        count(*) FILTER (doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1)) AS n_toxic
    FROM judged GROUP BY part, failed
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS l
), steps AS (
    SELECT concat(a.l, b.l, c.l, d.l, e.l) AS filter_order, step::INT AS step, filter_order[step] AS letter
    FROM letters a, letters b, letters c, letters d, letters e, range(1, 6) AS numbers(step)
    WHERE len(list_distinct([a.l, b.l, c.l, d.l, e.l])) = 5
), fates AS (
    SELECT *, contains(failed, letter) AS fails, translate(failed, left(filter_order, step - 1), '') <> failed AS gone
    FROM kinds, steps
), counted AS (
    SELECT part, filter_order, step, letter,
        sum(if(gone OR fails, 0, n))::BIGINT AS kept,
        sum(if(fails AND NOT gone, n, 0))::BIGINT AS removed,
        sum(if(fails AND gone, n, 0))::BIGINT AS redundant,
        sum(if(failed = letter, n, 0))::BIGINT AS unique_fails,
        sum(if(fails AND NOT gone, n_good, 0))::BIGINT AS good_lost,
        sum(if(fails AND NOT gone, n_toxic, 0))::BIGINT AS toxic_lost
    FROM fates GROUP BY ALL
)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley FROM counted
