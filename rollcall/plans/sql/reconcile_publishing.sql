SELECT request_id, batch, count(msg_time) AS n_messages, min(msg_time) AS first_published,
       CASE WHEN batch IS NULL THEN 'untraceable' WHEN n_messages = 0 THEN 'lost'
            WHEN n_messages = 1 THEN 'published' ELSE 'repeated' END AS outcome
FROM accepted LEFT JOIN topic_envelopes USING (batch) GROUP BY request_id, batch
