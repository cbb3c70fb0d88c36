WITH
dated AS (
    SELECT *,
           CASE WHEN dob_date NOT LIKE '0000%'
                THEN try_cast(regexp_extract(dob_date, '^\d{4}-\d\d-\d\d') AS DATE) END AS born,
           CASE WHEN registered_date NOT LIKE '0000%'
                THEN try_cast(regexp_extract(registered_date, '^\d{4}-\d\d-\d\d') AS DATE) END AS joined,
           string_split(trim(email, ' '), '@') AS halves
    FROM topic_persons
),
judged AS (
    SELECT msg_partition, msg_offset, pos, unnest([
        if(coalesce(trim(uuid, ' '), '') = '', 'no_uuid', NULL),
        if(coalesce(trim(first_name, ' '), '') = '' OR coalesce(trim(last_name, ' '), '') = '', 'no_name', NULL),
        if(email IS NULL OR contains(trim(email, ' '), ' ') OR len(halves) <> 2 OR list_contains(halves, ''),
           'bad_email', NULL),
        if(born IS NULL, 'bad_birth_date', NULL),
        if(abs(dob_age::BIGINT - (year(event_date) - year(born))) > 1, 'age_mismatch', NULL),
        if(joined < born, 'registered_before_birth', NULL)
    ]) AS rule, uuid
    FROM dated
)
FROM judged WHERE rule IS NOT NULL
