WITH RECURSIVE
walk AS (
    SELECT msg_partition, msg_offset, msg_time, '' AS route, root AS node
    FROM topic_envelopes WHERE json_type(root) = 'OBJECT'
    UNION ALL
    SELECT msg_partition, msg_offset, msg_time,
           route || coalesce('.' || unnest(json_keys(node)), '[]'),
           unnest(list_concat(json_extract(node, '$.*'), json_extract(node, '$[*]')))
    FROM walk
),
declared(path, declared_type) AS (
    VALUES ('results', 'array'), ('results[]', 'object')
    UNION ALL SELECT 'results[].' || unnest(['name', 'location', 'location.street', 'location.coordinates',
        'location.timezone', 'login', 'dob', 'registered']), 'object'
    UNION ALL SELECT 'results[].' || unnest(['location.street.number', 'location.postcode', 'dob.age',
        'registered.age']), 'number'
    UNION ALL SELECT 'results[].' || unnest(['gender', 'name.title', 'name.first', 'name.last', 'location.street.name',
        'location.city', 'location.state', 'location.country', 'location.coordinates.latitude',
        'location.coordinates.longitude', 'location.timezone.offset', 'location.timezone.description', 'email',
        'login.uuid', 'login.username', 'dob.date', 'registered.date', 'phone', 'cell']), 'string'
),
found AS (
    SELECT route[2:] AS path,
           CASE coalesce(json_type(node), 'NULL') WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
                WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
                ELSE 'number' END AS json_type,
           count(*) AS n_values, count(DISTINCT (msg_partition, msg_offset)) AS n_messages,
           min(msg_time) AS first_seen, max(msg_time) AS last_seen
    FROM walk WHERE route <> '' GROUP BY ALL
)
SELECT found.*,
       CASE WHEN declared_type IS NULL THEN 'undeclared' WHEN json_type IN (declared_type, 'null') THEN 'ok'
            ELSE 'mismatch' END AS verdict
FROM found LEFT JOIN declared USING (path)
