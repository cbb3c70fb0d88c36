SELECT rtrim(COLUMNS(* EXCLUDE (store)), ' '),
       count(*) FILTER (store = 'archive') AS n_archive,
       count(*) FILTER (store = 'users') AS n_users,
       count(*) FILTER (store = 'documents') AS n_documents
FROM (
    SELECT 'archive' AS store, gender, first_name, last_name, title, email, username FROM archive_persons
    UNION ALL SELECT 'users', gender, first_name, last_name, title, email, username FROM stored_users
    UNION ALL SELECT 'documents', gender, first_name, last_name, title, email, username FROM stored_persons
)
GROUP BY ALL HAVING NOT (n_archive = n_users AND n_users = n_documents)
