SELECT msg_partition, msg_offset, pos, username FROM topic_persons
