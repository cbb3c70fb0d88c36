WITH added AS (
    SELECT count(*) AS n, (SELECT coalesce(max(id), 0) FROM stored_ids) AS base FROM loadable WHERE source = 'topic'
)
SELECT table_name, count(id) + n AS n_rows, CASE WHEN n > 0 THEN base + n ELSE max(id) END AS last_id
FROM (SELECT *, unnest(['users', 'addresses', 'logins', 'contacts']) AS table_name FROM added)
LEFT JOIN stored_ids USING (table_name)
GROUP BY table_name, n, base
