SELECT d.document_id, d.uuid, count(DISTINCT a.code) AS n_candidates,
       if(n_candidates = 1, min(a.code), NULL) AS postcode
FROM stored_persons d
LEFT JOIN (
    SELECT DISTINCT uuid, street_number, street_name, city, raw ->> '$.location.postcode' AS code FROM archive_persons
) a ON d.uuid = a.uuid AND d.street_number IS NOT DISTINCT FROM a.street_number
    AND d.street_name IS NOT DISTINCT FROM a.street_name AND d.city IS NOT DISTINCT FROM a.city
WHERE d.postcode IS NULL GROUP BY d.document_id, d.uuid
