SELECT request_id, count(msg_time) AS n_matches, min(epoch_us(msg_time) - epoch_us(requested_at)) AS delay_us,
       n_matches = 0 AS overdue
FROM accepted a
LEFT JOIN topic_envelopes t ON a.batch = t.batch AND epoch_us(msg_time) - epoch_us(requested_at) BETWEEN 0 AND 900000000
WHERE a.batch IS NOT NULL GROUP BY request_id
