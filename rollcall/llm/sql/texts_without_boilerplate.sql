WITH numbered AS (
    SELECT doc_id, source, unnest(string_split(text, chr(10))) AS line,
           generate_subscripts(string_split(text, chr(10)), 1) AS line_no
    FROM documents
), lines AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content FROM numbered
), judged AS (
    SELECT content, content <> '' AND count(DISTINCT [source]) >= 10 AS is_boilerplate FROM lines GROUP BY content
), cleaned AS (
    SELECT doc_id,
           coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT is_boilerplate), '') AS text,
           count(*) FILTER (is_boilerplate) AS lines_removed
    FROM lines JOIN judged USING (content)
    GROUP BY doc_id
)
SELECT doc_id, cleaned.text, lang, source, length(coalesce(cleaned.text, '')) AS n_chars,
       coalesce(lines_removed, 0) AS lines_removed
FROM documents LEFT JOIN cleaned USING (doc_id)
