WITH records AS (
    SELECT uuid, lower(replace(trim(username, ' '), 'İ', 'i̇')) AS username, stored
    FROM (
        SELECT uuid, username, true AS stored FROM stored_persons
        UNION ALL SELECT uuid, username, false FROM topic_persons
    )
)
SELECT username, count(DISTINCT uuid) AS n_accounts,
       n_accounts - count(DISTINCT uuid) FILTER (stored) AS n_new_accounts,
       count(*) AS n_records, min(uuid) AS first_uuid
FROM records WHERE uuid IS NOT NULL AND username <> '' GROUP BY username HAVING n_accounts > 1
