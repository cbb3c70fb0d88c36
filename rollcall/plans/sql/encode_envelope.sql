SELECT request_id, regexp_replace(body, '[\r\n]', ' ', 'g') AS json_value FROM requests WHERE outcome = 'accepted'
