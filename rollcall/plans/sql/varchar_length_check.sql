SELECT part AS msg_partition, num AS msg_offset, pos, table_name, column_name, max_length, actual_length
FROM violations WHERE source = 'topic'
