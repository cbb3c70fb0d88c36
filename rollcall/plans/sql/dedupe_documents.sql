SELECT document_id, person.*, n_copies
FROM (SELECT person, min(document_id) AS document_id, count(*) AS n_copies FROM stored_persons GROUP BY person)
