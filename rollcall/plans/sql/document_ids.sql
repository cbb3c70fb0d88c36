SELECT msg_partition, msg_offset, pos,
       printf('%08x%05x%08x%016x%08x', epoch_us(msg_time) // 1000000, epoch_us(msg_time) % 1000000,
              msg_partition & 4294967295, msg_offset, pos) AS document_id
FROM topic_persons
