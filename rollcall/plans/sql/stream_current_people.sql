SELECT person.*, min(msg_time) OVER account AS first_seen, msg_time AS last_seen, count(*) OVER account AS n_seen
FROM topic_persons WHERE uuid IS NOT NULL
WINDOW account AS (PARTITION BY uuid)
QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY (msg_time, msg_partition, msg_offset, pos) DESC) = 1
