WITH
held AS (
    SELECT 'topic' AS place, email FROM topic_persons
    UNION ALL SELECT 'archive', email FROM archive_persons
    UNION ALL SELECT 'users', email FROM stored_users
    UNION ALL SELECT 'documents', email FROM stored_persons
),
asked AS (
    SELECT DISTINCT erasure_id, received_at, nullif(lower(replace(trim(email, ' '), 'İ', 'i̇')), '') AS email_key
    FROM erasure_requests
)
SELECT erasure_id, received_at,
       count(*) FILTER (place = 'topic') AS n_topic, count(*) FILTER (place = 'archive') AS n_archive,
       count(*) FILTER (place = 'users') AS n_users, count(*) FILTER (place = 'documents') AS n_documents,
       CASE WHEN email_key IS NULL THEN 'no_email' WHEN count(place) > n_topic THEN 'stored'
            WHEN n_topic > 0 THEN 'on_topic' ELSE 'clear' END AS status
FROM asked LEFT JOIN held ON email_key = lower(replace(trim(email, ' '), 'İ', 'i̇'))
GROUP BY erasure_id, received_at, email_key
