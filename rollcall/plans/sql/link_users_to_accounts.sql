WITH
users AS (
    SELECT user_id, address_id, contact_id, [rtrim(cell_value, ' ') FOR cell_value IN [
        gender, first_name, last_name, title, email, username, street_name, city, state, country, phone, cell,
        regexp_replace(nullif(street_number, 'NaN'), '^(-?\d+)\.0$', '\1'),
        regexp_replace(nullif(postcode, 'NaN'), '^(-?\d+)\.0$', '\1')
    ]] AS compared
    FROM aligned WHERE user_id IS NOT NULL
),
sources AS (
    SELECT DISTINCT uuid, [rtrim(cell_value, ' ') FOR cell_value IN [
        gender, first_name, last_name, title, email, username, street_name, city, state, country, phone, cell,
        street_number::VARCHAR, postcode::VARCHAR
    ]] AS compared
    FROM (SELECT person.* FROM stored_persons UNION ALL SELECT person.* FROM archive_persons)
)
SELECT user_id, address_id, contact_id, count(DISTINCT uuid) AS n_candidates,
       CASE WHEN n_candidates = 1 THEN min(uuid) END AS uuid
FROM users LEFT JOIN sources USING (compared)
GROUP BY user_id, address_id, contact_id
