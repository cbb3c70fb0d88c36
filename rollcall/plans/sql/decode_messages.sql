SELECT msg_partition, msg_offset, text AS json_value, msg_time AS event_time FROM messages
