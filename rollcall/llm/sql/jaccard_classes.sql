WITH RECURSIVE texts AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(lower(coalesce(text, '')), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), ngrams AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS ngram
    FROM texts
    WHERE len(words) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM ngrams
), links AS (
    SELECT one.doc_id, other.doc_id AS other_id
    FROM sized AS one JOIN sized AS other USING (ngram)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 5 * count(*) >= 4 * (one.size + other.size - count(*))
    UNION
    SELECT one.doc_id, other.doc_id FROM texts AS one JOIN texts AS other USING (text)
), reachable AS (
    SELECT doc_id, other_id FROM links
    UNION
    SELECT reachable.doc_id, links.other_id FROM reachable JOIN links ON reachable.other_id = links.doc_id
), counted AS (
    SELECT doc_id, count(*) - 1 AS n_links FROM links GROUP BY doc_id
)
SELECT doc_id, min(other_id) AS class_id, n_links, doc_id = min(other_id) AS kept
FROM reachable JOIN counted USING (doc_id)
GROUP BY doc_id, n_links
