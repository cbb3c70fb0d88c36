SELECT row_number() OVER (ORDER BY msg_partition, msg_offset, pos) AS id, msg_partition, msg_offset, pos
FROM topic_persons
