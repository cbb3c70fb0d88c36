SELECT row_number() OVER (ORDER BY part, num, pos) AS id, * EXCLUDE (source, part, num, pos, stamp)
FROM loadable WHERE source = 'topic'
