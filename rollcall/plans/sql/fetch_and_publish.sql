SELECT request_id, regexp_replace(body, '[\r\n]', ' ', 'g') AS json_value, n_persons, batch FROM accepted
