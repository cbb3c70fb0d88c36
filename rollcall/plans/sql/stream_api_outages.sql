WITH
failures AS (
    SELECT requested_at, status,
           epoch_us(requested_at) - lag(epoch_us(requested_at)) OVER (ORDER BY requested_at) AS pause_us
    FROM requests WHERE outcome <> 'accepted'
),
numbered AS (SELECT *, count(*) FILTER (pause_us > 600000000) OVER (ORDER BY requested_at) AS outage FROM failures)
SELECT min(requested_at) AS first_failure, max(requested_at) AS last_failure,
       count(*) AS n_failures, count(*) - count(status) AS n_no_response
FROM numbered GROUP BY outage
