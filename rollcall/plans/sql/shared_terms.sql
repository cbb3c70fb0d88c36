-- Definitions that the expected results share. Each other file is one DuckDB query over these and the exported tables.
WITH
messages AS (
    SELECT msg_partition, msg_offset, msg_time, msg_value,
           make_timestamp(epoch_us(msg_time))::DATE AS event_date,
           decode(msg_value) AS text,
           regexp_replace(text, '[\r\n]', ' ', 'g') AS line
    FROM topic_records
),
requests AS (
    SELECT DISTINCT *,
           CASE WHEN status IS NULL THEN 'no_response'
                WHEN status <> 200 THEN 'bad_status'
                WHEN json_valid(body) THEN 'accepted'
                ELSE 'bad_json' END AS outcome
    FROM api_responses
),
-- Every text that may be an envelope, identified by (source, part, num).
texts AS (
    SELECT 'topic' AS source, msg_partition AS part, msg_offset AS num, msg_time AS stamp, text FROM messages
    UNION ALL SELECT 'archive', 0, line_no, NULL, json_value FROM archive_lines
    UNION ALL SELECT 'api', 0, request_id, requested_at, body FROM requests WHERE outcome = 'accepted'
),
-- Text after the root value is ignored: the root ends where the brackets outside of strings first balance.
tokens AS (
    SELECT source, part, num, unnest(found) AS token, generate_subscripts(found, 1) AS place
    FROM (
        SELECT *, regexp_extract_all(ltrim(text, E' \t\r\n'), '"(?:[^"\\]|\\.)*"|[^"{}\[\]]+|.') AS found
        FROM texts WHERE NOT json_valid(text)
    )
),
depths AS (
    SELECT *, sum((token IN ('{', '['))::INT - (token IN ('}', ']'))::INT)
              OVER (PARTITION BY source, part, num ORDER BY place) AS depth
    FROM tokens
),
heads AS (
    SELECT source, part, num, string_agg(token, '' ORDER BY place) AS head
    FROM (FROM depths QUALIFY place <= min(place) FILTER (depth = 0) OVER (PARTITION BY source, part, num))
    GROUP BY ALL
),
roots AS (
    SELECT texts.*, (CASE WHEN json_valid(text) THEN text WHEN json_valid(head) THEN head END)::JSON AS root
    FROM texts LEFT JOIN heads USING (source, part, num)
),
envelopes AS (
    SELECT *,
           CASE WHEN json_type(root, '$.info.batch') = 'VARCHAR' THEN root ->> '$.info.batch' END AS batch,
           CASE WHEN json_type(root, '$.results') = 'ARRAY'
                 AND list_has_all(['OBJECT', 'NULL'], json_type(root, '$.results[*]'))
                THEN json_extract(root, '$.results[*]') END AS results,
           coalesce(len(results), 0)::INT AS n_persons
    FROM roots
),
elements AS (
    SELECT source, part, num, stamp, (generate_subscripts(results, 1) - 1)::INT AS pos, unnest(results) AS raw
    FROM envelopes
),
persons AS (
    SELECT *, {
        gender: raw ->> '$.gender',
        title: raw ->> '$.name.title',
        first_name: raw ->> '$.name.first',
        last_name: raw ->> '$.name.last',
        street_number: try_cast(regexp_extract((raw -> '$.location.street.number')::VARCHAR, '^-?\d+$') AS INT),
        street_name: raw ->> '$.location.street.name',
        city: raw ->> '$.location.city',
        state: raw ->> '$.location.state',
        country: raw ->> '$.location.country',
        postcode: try_cast(regexp_extract((raw -> '$.location.postcode')::VARCHAR, '^-?\d+$') AS INT),
        latitude: raw ->> '$.location.coordinates.latitude',
        longitude: raw ->> '$.location.coordinates.longitude',
        tz_offset: raw ->> '$.location.timezone.offset',
        tz_description: raw ->> '$.location.timezone.description',
        email: raw ->> '$.email',
        uuid: raw ->> '$.login.uuid',
        username: raw ->> '$.login.username',
        dob_date: raw ->> '$.dob.date',
        dob_age: try_cast(regexp_extract((raw -> '$.dob.age')::VARCHAR, '^-?\d+$') AS INT),
        registered_date: raw ->> '$.registered.date',
        registered_age: try_cast(regexp_extract((raw -> '$.registered.age')::VARCHAR, '^-?\d+$') AS INT),
        phone: raw ->> '$.phone',
        cell: raw ->> '$.cell'
    } AS person
    FROM elements
),
topic_envelopes AS (
    SELECT part AS msg_partition, num AS msg_offset, stamp AS msg_time, text, root, batch, results, n_persons
    FROM envelopes WHERE source = 'topic'
),
accepted AS (
    SELECT num AS request_id, stamp AS requested_at, text AS body, batch, n_persons FROM envelopes WHERE source = 'api'
),
topic_persons AS (
    SELECT part AS msg_partition, num AS msg_offset, pos, stamp AS msg_time,
           make_timestamp(epoch_us(stamp))::DATE AS event_date, raw, person, person.*
    FROM persons WHERE source = 'topic'
),
archive_persons AS (
    SELECT num AS line_no, pos, raw, person, person.* FROM persons WHERE source = 'archive'
),
-- Every value that is too long for its column, and the persons of the envelopes that have none.
violations AS (
    SELECT source, part, num, pos, cell[1] AS table_name, cell[2] AS column_name, cell[3] AS max_length,
           length(rtrim(cell[4], ' '))::INT AS actual_length
    FROM (
        SELECT source, part, num, pos, unnest([
            ('users', 'gender', 10, person.gender),
            ('users', 'first_name', 100, person.first_name),
            ('users', 'last_name', 100, person.last_name),
            ('users', 'title', 50, person.title),
            ('users', 'email', 255, person.email),
            ('users', 'username', 100, person.username),
            ('addresses', 'street_name', 255, person.street_name),
            ('addresses', 'city', 100, person.city),
            ('addresses', 'state', 100, person.state),
            ('addresses', 'country', 100, person.country),
            ('logins', 'username', 100, person.username),
            ('contacts', 'phone', 50, person.phone),
            ('contacts', 'cell', 50, person.cell)
        ]) AS cell
        FROM persons
    )
    WHERE actual_length > max_length
),
fitted AS (
    SELECT source, part, num, pos, stamp,
           left(person.gender, 10) AS gender, left(person.first_name, 100) AS first_name,
           left(person.last_name, 100) AS last_name, left(person.title, 50) AS title,
           left(person.email, 255) AS email, left(person.username, 100) AS username,
           left(person.street_name, 255) AS street_name, person.street_number::VARCHAR AS street_number,
           left(person.city, 100) AS city, left(person.state, 100) AS state, left(person.country, 100) AS country,
           person.postcode::VARCHAR AS postcode, left(person.username, 100) AS login_username,
           left(person.phone, 50) AS phone, left(person.cell, 50) AS cell
    FROM persons
),
loadable AS (
    FROM fitted ANTI JOIN violations USING (source, part, num)
),
stored_persons AS (
    SELECT *, person.*
    FROM (
        SELECT document_id, {
            gender: gender, title: name.title, first_name: name.first, last_name: name.last,
            street_number: location.street.number, street_name: location.street.name,
            city: location.city, state: location.state, country: location.country, postcode: location.postcode,
            latitude: location.coordinates.latitude, longitude: location.coordinates.longitude,
            tz_offset: location.timezone.offset, tz_description: location.timezone.description,
            email: email, uuid: login.uuid, username: login.username, dob_date: dob.date, dob_age: dob.age,
            registered_date: registered.date, registered_age: registered.age, phone: phone, cell: cell
        } AS person
        FROM stored_documents
    )
),
accounts AS (
    SELECT *, count(*) OVER (PARTITION BY uuid) AS n_documents
    FROM stored_persons WHERE uuid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY document_id DESC) = 1
),
stored_ids AS (
    SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY id) AS row_no
    FROM (
        SELECT 'users' AS table_name, id FROM stored_users
        UNION ALL SELECT 'addresses', id FROM stored_addresses
        UNION ALL SELECT 'logins', id FROM stored_logins
        UNION ALL SELECT 'contacts', id FROM stored_contacts
    )
),
aligned AS (
    SELECT row_no, u.id AS user_id, a.id AS address_id, l.id AS login_id, c.id AS contact_id,
           gender, first_name, last_name, title, email, u.username,
           street_name, street_number, city, state, country, postcode, l.username AS login_username, phone, cell
    FROM (SELECT *, row_number() OVER (ORDER BY id) AS row_no FROM stored_users) u
    FULL JOIN (SELECT *, row_number() OVER (ORDER BY id) AS row_no FROM stored_addresses) a USING (row_no)
    FULL JOIN (SELECT *, row_number() OVER (ORDER BY id) AS row_no FROM stored_logins) l USING (row_no)
    FULL JOIN (SELECT *, row_number() OVER (ORDER BY id) AS row_no FROM stored_contacts) c USING (row_no)
),
-- DuckDB lower-cases a dotted capital I to one character, where Unicode's default gives two.
erased_emails AS (
    SELECT DISTINCT lower(replace(trim(email, ' '), 'İ', 'i̇')) AS email_key FROM erasure_requests WHERE email_key <> ''
)
