SELECT count(*) AS n_inserted, n_inserted + (SELECT count(*) FROM stored_documents) AS n_documents FROM topic_persons
