SELECT msg_partition, msg_offset, pos, person.* FROM topic_persons
