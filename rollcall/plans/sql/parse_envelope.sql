SELECT msg_partition, msg_offset, batch, len(results)::INT AS n_persons FROM topic_envelopes
