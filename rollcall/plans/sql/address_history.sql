WITH
sightings AS (
    SELECT uuid, msg_time, struct_pack(street_number, street_name, city, state, country, postcode) AS address,
           row_number() OVER (PARTITION BY uuid ORDER BY msg_time, msg_partition, msg_offset, pos) AS turn
    FROM topic_persons WHERE uuid IS NOT NULL
),
moves AS (
    SELECT *, address IS DISTINCT FROM lag(address) OVER (PARTITION BY uuid ORDER BY turn) AS moved FROM sightings
),
numbered AS (SELECT *, count(*) FILTER (moved) OVER (PARTITION BY uuid ORDER BY turn) AS version FROM moves),
versions AS (SELECT uuid, version, address, min(msg_time) AS valid_from, count(*) AS n_seen FROM numbered GROUP BY ALL)
SELECT uuid, version, address.*, valid_from,
       lead(valid_from) OVER (PARTITION BY uuid ORDER BY version) AS valid_to, n_seen
FROM versions
