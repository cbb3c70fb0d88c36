SELECT request_id, requested_at, status, error, outcome AS reason FROM requests WHERE outcome <> 'accepted'
