WITH
loaded AS (SELECT count(*) FROM loadable WHERE source IN ('topic', 'api')),
stores(store, rows_before, rows_written) AS (
    SELECT 'topic', count(*), (SELECT count(*) FROM accepted) FROM topic_records
    UNION ALL SELECT 'archive', count(*), (SELECT count(text) FROM texts WHERE source <> 'archive') FROM archive_lines
    UNION ALL SELECT 'users', count(*), (FROM loaded) FROM stored_users
    UNION ALL SELECT 'addresses', count(*), (FROM loaded) FROM stored_addresses
    UNION ALL SELECT 'logins', count(*), (FROM loaded) FROM stored_logins
    UNION ALL SELECT 'contacts', count(*), (FROM loaded) FROM stored_contacts
    UNION ALL
    SELECT 'documents', count(*), (SELECT count(*) FROM elements WHERE source <> 'archive') FROM stored_documents
)
SELECT *, if(store = 'archive', 0, rows_before) + rows_written AS rows_after FROM stores
