SELECT msg_partition, msg_offset, pos, street_name, street_number::VARCHAR AS street_number,
       city, state, country, postcode::VARCHAR AS postcode
FROM topic_persons
