SELECT msg_partition, msg_offset, msg_time AS event_time, event_date, sha256(text) AS text_sha256
FROM messages WHERE text IS NOT NULL
