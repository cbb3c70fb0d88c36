WITH incoming AS (
    FROM topic_persons WHERE uuid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY (msg_time, msg_partition, msg_offset, pos) DESC) = 1
)
SELECT unnest(coalesce(i.person, a.person)),
       CASE WHEN a.uuid IS NULL THEN 'inserted' WHEN i.uuid IS NULL THEN 'kept'
            WHEN a.person IS NOT DISTINCT FROM i.person THEN 'unchanged' ELSE 'updated' END AS action
FROM accounts a FULL JOIN incoming i ON a.uuid = i.uuid
