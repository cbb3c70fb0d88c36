SELECT msg_partition, msg_offset, pos, gender, title, first_name AS first, last_name AS last,
       street_name, street_number, city, state, country, postcode, email, username, phone, cell
FROM topic_persons
