WITH pairs AS (
    SELECT msg_partition, msg_offset, pos, uuid, msg_time, to_json(person) AS later,
           lag(later) OVER (PARTITION BY uuid ORDER BY msg_time, msg_partition, msg_offset, pos) AS earlier
    FROM topic_persons WHERE uuid IS NOT NULL
)
SELECT msg_partition, msg_offset, pos, leaf, uuid, msg_time AS changed_at,
       earlier ->> leaf AS old_value, later ->> leaf AS new_value
FROM (SELECT *, unnest(json_keys(earlier)) AS leaf FROM pairs)
WHERE old_value IS DISTINCT FROM new_value
