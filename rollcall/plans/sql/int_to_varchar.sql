SELECT msg_partition, msg_offset, pos, street_number::VARCHAR AS street_number, postcode::VARCHAR AS postcode
FROM topic_persons
