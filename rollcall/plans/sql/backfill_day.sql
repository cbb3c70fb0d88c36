SELECT msg_partition, msg_offset, pos, event_date, uuid, country,
       if(event_date = DATE '2025-04-18', raw ->> '$.location.postcode', postcode::VARCHAR) AS postcode
FROM topic_persons
