WITH
matched AS (
    SELECT *, coalesce(lower(replace(trim(email, ' '), 'İ', 'i̇')) IN (FROM erased_emails), false) AS is_named
    FROM (
        SELECT msg_partition AS part, msg_offset AS num, pos, uuid, email, city, username, cell FROM topic_persons
        UNION ALL BY NAME SELECT uuid, email FROM stored_persons
    )
),
remaining AS (
    SELECT 'topic' AS source, * FROM matched ANTI JOIN (SELECT uuid FROM matched WHERE is_named) USING (uuid)
    WHERE pos IS NOT NULL AND NOT is_named
),
skipped AS (FROM violations SEMI JOIN remaining USING (source, part, num, pos))
SELECT 'tables' AS store, row_number() OVER (ORDER BY part, num, pos) AS id, email, city, username, cell
FROM fitted SEMI JOIN remaining USING (source, part, num, pos) ANTI JOIN skipped USING (source, part, num)
UNION ALL SELECT unnest(['archive', 'documents']), NULL, email, city, username, cell FROM remaining
