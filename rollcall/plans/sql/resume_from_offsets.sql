WITH offered AS (
    SELECT *, coalesce(msg_offset >= next_offset, true) AS due
    FROM (SELECT *, unnest((SELECT list(DISTINCT sink) FROM sink_offsets)) AS sink FROM topic_envelopes)
    LEFT JOIN sink_offsets USING (sink, msg_partition)
)
SELECT sink, msg_partition, count(*) FILTER (due) AS n_messages,
       coalesce(sum(n_persons) FILTER (due), 0)::BIGINT AS n_persons, min(msg_time) FILTER (due) AS oldest_time,
       coalesce(max(msg_offset) FILTER (due) + 1, offered.next_offset) AS next_offset,
       coalesce(offered.next_offset < min(msg_offset), false) AS maybe_lost
FROM offered GROUP BY sink, msg_partition, offered.next_offset
