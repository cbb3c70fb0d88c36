SELECT topic, msg_partition, msg_offset, msg_time, msg_time_type, msg_key, msg_value FROM topic_records
