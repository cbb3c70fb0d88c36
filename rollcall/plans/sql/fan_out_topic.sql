WITH loaded AS (FROM loadable WHERE source = 'topic')
SELECT 'archive' AS store, count(line) AS n_rows, count(DISTINCT line) AS n_distinct FROM messages
UNION ALL SELECT 'users', count(*), count(DISTINCT [gender, first_name, last_name, title, email, username]) FROM loaded
UNION ALL
SELECT 'addresses', count(*), count(DISTINCT [street_name, street_number, city, state, country, postcode]) FROM loaded
UNION ALL SELECT 'logins', count(*), count(DISTINCT [username]) FROM loaded
UNION ALL SELECT 'contacts', count(*), count(DISTINCT [phone, cell]) FROM loaded
UNION ALL SELECT 'documents', count(*), count(DISTINCT person) FROM topic_persons
