WITH
layout(table_name, column_name, ordinal, max_length) AS (
    VALUES ('users', 'id', 1, NULL), ('users', 'gender', 2, 10), ('users', 'first_name', 3, 100),
           ('users', 'last_name', 4, 100), ('users', 'title', 5, 50), ('users', 'email', 6, 255),
           ('users', 'username', 7, 100),
           ('addresses', 'id', 1, NULL), ('addresses', 'street_name', 2, 255), ('addresses', 'street_number', 3, 50),
           ('addresses', 'city', 4, 100), ('addresses', 'state', 5, 100), ('addresses', 'country', 6, 100),
           ('addresses', 'postcode', 7, 20),
           ('logins', 'id', 1, NULL), ('logins', 'username', 2, 100),
           ('contacts', 'id', 1, NULL), ('contacts', 'phone', 2, 50), ('contacts', 'cell', 3, 50)
),
stored AS (
    SELECT 'users' AS table_name, id, to_json(t) AS fields FROM stored_users t
    UNION ALL SELECT 'addresses', id, to_json(t) FROM stored_addresses t
    UNION ALL SELECT 'logins', id, to_json(t) FROM stored_logins t
    UNION ALL SELECT 'contacts', id, to_json(t) FROM stored_contacts t
),
kept AS (
    SELECT table_name, column_name, id, fields ->> column_name AS content
    FROM stored JOIN layout USING (table_name)
    QUALIFY bool_or(length(rtrim(content, ' ')) > max_length) OVER (PARTITION BY table_name, id) IS NOT TRUE
)
SELECT layout.*, count(id) AS n_rows, count(content) AS n_filled
FROM layout LEFT JOIN kept USING (table_name, column_name) GROUP BY ALL
