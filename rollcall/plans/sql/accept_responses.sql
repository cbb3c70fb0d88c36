SELECT request_id, requested_at, strlen(body) AS body_bytes FROM requests WHERE outcome = 'accepted'
