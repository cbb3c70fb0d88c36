SELECT to_timestamp(floor(epoch_us(requests.requested_at) / 300e6) * 300) AS slot_start,
       count(*) AS n_requests, count(n_persons) AS n_published, coalesce(sum(n_persons), 0)::BIGINT AS n_persons
FROM requests LEFT JOIN accepted USING (request_id) GROUP BY ALL
