WITH windowed AS (
    SELECT to_timestamp((floor(epoch_us(msg_time) / 300e6) - unnest(range(12))) * 300) AS window_start,
           n_persons, overlong
    FROM topic_envelopes
    LEFT JOIN (
        SELECT DISTINCT part AS msg_partition, num AS msg_offset, true AS overlong
        FROM violations WHERE source = 'topic'
    ) USING (msg_partition, msg_offset)
)
SELECT window_start, count(*) AS n_messages, count(*) FILTER (n_persons = 0) AS n_without_persons,
       count(overlong) AS n_overlong, (n_without_persons + n_overlong) / n_messages AS reject_rate
FROM windowed GROUP BY window_start
