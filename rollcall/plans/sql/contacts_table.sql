SELECT msg_partition, msg_offset, pos, phone, cell FROM topic_persons
