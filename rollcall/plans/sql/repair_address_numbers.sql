SELECT new.*,
       (new.street_number IS DISTINCT FROM old.street_number)::INT
       + (new.postcode IS DISTINCT FROM old.postcode)::INT AS n_repaired
FROM (
    SELECT * REPLACE (regexp_replace(nullif(street_number, 'NaN'), '^(-?\d+)\.0$', '\1') AS street_number,
                      regexp_replace(nullif(postcode, 'NaN'), '^(-?\d+)\.0$', '\1') AS postcode)
    FROM stored_addresses
) new
JOIN stored_addresses old USING (id)
