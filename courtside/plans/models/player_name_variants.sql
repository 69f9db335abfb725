WITH RECURSIVE spellings AS (
    SELECT team, player, count(*) AS n_plays, list(DISTINCT game_key) AS game_keys,
        regexp_replace(lower(nfc_normalize(player)), '[\s\v\x85\pZ]', '', 'g') AS folded
    FROM (SELECT DISTINCT * FROM plays) WHERE player IS NOT NULL GROUP BY team, player
), links AS (
    SELECT team, a.player, b.player AS other
    FROM spellings a JOIN spellings b USING (team)
    WHERE length(a.folded) = length(b.folded) AND (a.folded = b.folded OR (
        length(a.folded) >= 3 AND NOT list_has_any(a.game_keys, b.game_keys)
        AND len([i FOR i IN generate_series(1, length(a.folded)) IF a.folded[i] <> b.folded[i]]) = 1))
), reach AS (
    SELECT * FROM links
    UNION
    SELECT r.team, r.player, l.other FROM reach r JOIN links l ON l.team = r.team AND l.player = r.other
)
SELECT r.team, r.player, own.n_plays, first(r.other ORDER BY o.n_plays DESC, r.other) AS canonical_name,
    count(*) AS group_size
FROM reach r JOIN spellings own USING (team, player) JOIN spellings o ON o.team = r.team AND o.player = r.other
GROUP BY 1, 2, 3
