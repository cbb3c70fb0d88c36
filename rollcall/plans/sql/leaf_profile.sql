WITH
leaves AS (
    SELECT unnest(['gender', 'title', 'first_name', 'last_name', 'street_number', 'street_name', 'city', 'state',
                   'country', 'postcode', 'latitude', 'longitude', 'tz_offset', 'tz_description', 'email', 'uuid',
                   'username', 'dob_date', 'dob_age', 'registered_date', 'registered_age', 'phone', 'cell']) AS leaf
),
cells AS (
    SELECT leaf, pos, fields ->> leaf AS content,
           CASE leaf WHEN 'street_number' THEN raw ->> '$.location.street.number'
                     WHEN 'postcode' THEN raw ->> '$.location.postcode'
                     WHEN 'dob_age' THEN raw ->> '$.dob.age'
                     WHEN 'registered_age' THEN raw ->> '$.registered.age' END AS sent
    FROM (
        SELECT *, unnest(json_keys(fields)) AS leaf FROM (SELECT pos, raw, to_json(person) AS fields FROM topic_persons)
    )
)
SELECT leaf, count(pos) AS n_persons, count(pos) - count(content) AS n_null,
       count(sent) FILTER (content IS NULL) AS n_lost, count(*) FILTER (trim(content, ' ') = '') AS n_blank,
       count(DISTINCT content) AS n_distinct, max(length(content))::INT AS max_length
FROM leaves LEFT JOIN cells USING (leaf) GROUP BY leaf
