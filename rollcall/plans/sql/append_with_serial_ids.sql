SELECT (SELECT coalesce(max(id), 0) FROM stored_ids) + row_number() OVER (ORDER BY part, num, pos) AS id,
       part AS msg_partition, num AS msg_offset, pos, username
FROM loadable WHERE source = 'topic'
