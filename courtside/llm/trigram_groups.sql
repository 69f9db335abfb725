WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), sets AS (
    SELECT doc_id, list_sort(list_distinct(
        [concat_ws(' ', words[i], words[i + 1], words[i + 2]) FOR i IN range(1, greatest(len(words) - 2, least(len(words), 1)) + 1)]
    )) AS shingles
    FROM split
), classes AS (
    SELECT *, len(shingles) AS n_shingles, if(n_shingles = 0, doc_id, min(doc_id) OVER (PARTITION BY shingles)) AS class_id
    FROM sets
), members AS (
    SELECT class_id, n_shingles, unnest(shingles) AS shingle FROM classes WHERE doc_id = class_id
), links AS (
    SELECT a.class_id AS one, b.class_id AS other
    FROM members a JOIN members b ON a.shingle = b.shingle AND a.class_id <> b.class_id
    GROUP BY a.class_id, b.class_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 90 * (a.n_shingles + b.n_shingles - count(*))
), reachable(class_id, reached) AS (
    SELECT class_id, class_id FROM classes
    UNION
    SELECT class_id, other FROM reachable JOIN links ON one = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, class_id
FROM classes JOIN reachable USING (class_id)
GROUP BY doc_id, n_shingles, class_id
