SELECT sha256(line) AS line_sha256, strlen(line) AS n_bytes FROM messages WHERE line IS NOT NULL
