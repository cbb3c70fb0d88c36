WITH judged AS (
    SELECT *,
           row_number() OVER (PARTITION BY msg_value ORDER BY msg_time, msg_partition, msg_offset) AS copy_no,
           max(epoch_us(msg_time)) OVER (PARTITION BY msg_partition ORDER BY msg_offset) - epoch_us(msg_time) AS late_us
    FROM messages
)
SELECT msg_partition, count(*) AS n_messages, coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS n_bytes,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       last_offset - first_offset + 1 - n_messages AS n_missing,
       count(msg_value) FILTER (copy_no > 1) AS n_repeats,
       count(*) FILTER (late_us > 0) AS n_late, max(late_us) AS max_late_us
FROM judged GROUP BY msg_partition
