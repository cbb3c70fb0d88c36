SELECT person.*
FROM archive_persons
WHERE line_no IN (SELECT min(line_no) FROM archive_lines GROUP BY regexp_replace(json_value, '[\r\n]', ' ', 'g'))
