WITH
repaired AS (
    SELECT * EXCLUDE (user_id, address_id, login_id, contact_id)
             REPLACE (regexp_replace(nullif(street_number, 'NaN'), '^(-?\d+)\.0$', '\1') AS street_number,
                      regexp_replace(nullif(postcode, 'NaN'), '^(-?\d+)\.0$', '\1') AS postcode)
    FROM aligned
),
kept AS (SELECT * EXCLUDE (row_no), count(*) AS n_copies, min(row_no) AS first_row FROM repaired GROUP BY ALL)
SELECT row_number() OVER (ORDER BY first_row) AS id, * EXCLUDE (first_row) FROM kept
