SELECT to_timestamp(floor(epoch_us(msg_time) / 300e6) * 300) AS slot_start, count(*) AS n_messages,
       count(*) FILTER (n_persons = 0) AS n_without_persons, count(*) FILTER (n_persons BETWEEN 1 AND 29) AS n_short,
       sum(n_persons)::BIGINT AS n_documents, n_documents = 0 AS is_empty
FROM topic_envelopes GROUP BY slot_start
