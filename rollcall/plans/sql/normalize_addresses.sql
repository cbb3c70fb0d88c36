WITH
plain AS (SELECT id, nullif(lower(replace(trim(COLUMNS(* EXCLUDE (id)), ' '), 'İ', 'i̇')), '') FROM stored_addresses),
comparable AS (
    SELECT * REPLACE (regexp_replace(nullif(street_number, 'nan'), '^(\d+)\.0$', '\1') AS street_number,
                      regexp_replace(nullif(postcode, 'nan'), '^(\d+)\.0$', '\1') AS postcode)
    FROM plain
)
SELECT id, min(id) OVER address AS address_id, count(*) OVER address AS n_sharing
FROM comparable WHERE street_name IS NOT NULL AND city IS NOT NULL
WINDOW address AS (PARTITION BY street_name, street_number, city, state, country, postcode)
UNION ALL SELECT id, id, 1 FROM comparable WHERE street_name IS NULL OR city IS NULL
