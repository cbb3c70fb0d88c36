WITH
incoming AS (
    SELECT part, num, pos, lower(replace(trim(email, ' '), 'İ', 'i̇')) AS email_key,
           struct_pack(gender, first_name, last_name, title, email, username) AS fields
    FROM fitted ANTI JOIN violations USING (source, part, num, pos)
    WHERE source = 'topic' AND email_key <> ''
    QUALIFY row_number() OVER (PARTITION BY email_key ORDER BY (stamp, part, num, pos) DESC) = 1
),
known AS (
    SELECT id, lower(replace(trim(email, ' '), 'İ', 'i̇')) AS email_key,
           struct_pack(gender, first_name, last_name, title, email, username) AS fields
    FROM stored_users
)
SELECT id, unnest(coalesce(incoming.fields, known.fields)), if(pos IS NULL, 'kept', 'matched') AS action
FROM known LEFT JOIN incoming USING (email_key)
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM known) + row_number() OVER (ORDER BY part, num, pos), fields.*, 'inserted'
FROM incoming ANTI JOIN known USING (email_key)
