WITH RECURSIVE
records AS (FROM stored_persons WHERE uuid IS NOT NULL),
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
),
people AS (
    SELECT person_id, count(DISTINCT uuid) AS n_accounts, count(*) AS n_documents,
           arg_max(first_name, document_id) FILTER (trim(first_name, ' ') <> '') AS first_name,
           arg_max(last_name, document_id) FILTER (trim(last_name, ' ') <> '') AS last_name,
           arg_max(email, document_id) FILTER (trim(email, ' ') <> '') AS email,
           arg_max(phone, document_id) FILTER (trim(phone, ' ') <> '') AS phone,
           arg_max(cell, document_id) FILTER (trim(cell, ' ') <> '') AS cell,
           arg_max(dob_date, document_id) FILTER (trim(dob_date, ' ') <> '') AS dob_date,
           arg_max(struct_pack(street_number, street_name, city, state, country, postcode), document_id)
               FILTER (trim(city, ' ') <> '') AS address
    FROM records JOIN (SELECT uuid, min(reached) AS person_id FROM reach GROUP BY uuid) USING (uuid)
    GROUP BY person_id
)
SELECT * EXCLUDE (address), address.* FROM people
