WITH RECURSIVE
records AS (
    FROM (SELECT uuid, email, cell FROM stored_persons UNION SELECT uuid, email, cell FROM topic_persons)
    WHERE uuid IS NOT NULL
),
held AS (
    SELECT DISTINCT uuid, unnest(['email:' || nullif(lower(replace(trim(email, ' '), 'İ', 'i̇')), ''),
                                  'cell:' || nullif(regexp_replace(cell, '[^0-9]', '', 'g'), '')]) AS contact
    FROM records
),
real AS (FROM held WHERE contact IS NOT NULL QUALIFY count(*) OVER (PARTITION BY contact) <= 20),
links AS (SELECT DISTINCT a.uuid AS here, b.uuid AS there FROM real a JOIN real b USING (contact)),
reach AS (
    SELECT uuid, uuid AS reached FROM records
    UNION SELECT uuid, there FROM reach JOIN links ON reached = here
)
SELECT uuid, min(reached) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY uuid
