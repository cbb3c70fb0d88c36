WITH
named AS (FROM stored_persons WHERE lower(replace(trim(email, ' '), 'İ', 'i̇')) IN (FROM erased_emails)),
places AS (SELECT row_no FROM aligned WHERE lower(replace(trim(email, ' '), 'İ', 'i̇')) IN (FROM erased_emails))
SELECT 'documents' AS store, document_id AS row_id
FROM stored_persons WHERE document_id IN (SELECT document_id FROM named) OR uuid IN (SELECT uuid FROM named)
UNION ALL SELECT table_name, id::VARCHAR FROM stored_ids WHERE row_no IN (FROM places)
