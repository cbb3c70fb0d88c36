SELECT msg_partition, block_start, n_messages, strlen(bundle) AS n_bytes, sha256(bundle) AS text_sha256
FROM (
    SELECT msg_partition, msg_offset - (msg_offset % 100 + 100) % 100 AS block_start,
           count(*) AS n_messages, string_agg(line, chr(10) ORDER BY msg_offset) AS bundle
    FROM messages WHERE line IS NOT NULL GROUP BY ALL
)
