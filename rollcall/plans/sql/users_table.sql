SELECT msg_partition, msg_offset, pos, gender, first_name, last_name, title, email, username FROM topic_persons
