SELECT num AS request_id, pos, concat_ws(' ', person.first_name, person.last_name) AS full_name
FROM persons WHERE source = 'api'
