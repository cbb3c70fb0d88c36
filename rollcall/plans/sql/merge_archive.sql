SELECT sha256(line) AS line_sha256,
       count(*) FILTER (archived) AS n_archive, count(*) FILTER (NOT archived) AS n_topic,
       greatest(n_archive, n_topic) AS n_merged,
       CASE WHEN n_topic = 0 THEN 'archive_only' WHEN n_archive = 0 THEN 'topic_only' ELSE 'both' END AS found_in
FROM (
    SELECT regexp_replace(json_value, '[\r\n]', ' ', 'g') AS line, true AS archived FROM archive_lines
    UNION ALL SELECT line, false FROM messages WHERE line IS NOT NULL
)
GROUP BY line
