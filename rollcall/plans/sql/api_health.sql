SELECT * EXCLUDE (latencies),
       latencies[(len(latencies) + 1) // 2] AS p50_ms, latencies[(19 * len(latencies) + 19) // 20] AS p95_ms
FROM (
    SELECT to_timestamp(floor(epoch_us(requests.requested_at) / 3600e6) * 3600) AS hour_start, count(*) AS n_requests,
           count(*) FILTER (outcome = 'no_response') AS n_no_response,
           count(*) FILTER (outcome = 'bad_status') AS n_bad_status,
           count(*) FILTER (outcome = 'bad_json') AS n_bad_json,
           count(*) FILTER (outcome = 'accepted') AS n_accepted,
           coalesce(sum(n_persons), 0)::BIGINT AS n_persons,
           list(elapsed_ms ORDER BY elapsed_ms) FILTER (elapsed_ms IS NOT NULL) AS latencies
    FROM requests LEFT JOIN accepted USING (request_id) GROUP BY ALL
)
