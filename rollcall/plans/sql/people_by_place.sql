SELECT ['city', 'state', 'country', 'all'][1 + bit_count(grouping(country, state, city))] AS level,
       country, state, city, count(*) AS n_accounts, coalesce(sum(n_documents), 0)::BIGINT AS n_documents
FROM accounts GROUP BY ROLLUP (country, state, city)
