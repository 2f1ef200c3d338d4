-- The groups of documents that share at least 80% of their word pairs, by comparing all of them.
WITH RECURSIVE
texts AS (
    SELECT doc_id,
        regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
    FROM documents
),
pairs AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(words[2:]) AS next_word
    FROM texts
),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, next_word) AS shingle
    FROM pairs
    WHERE next_word IS NOT NULL OR n_words = 1
),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
),
sized AS (FROM shingles JOIN sizes USING (doc_id)),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 80 * (a.n_shingles + b.n_shingles - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS other FROM sizes
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
