WITH
slotted AS (SELECT floor(epoch_us(requested_at) / 300e6)::BIGINT AS slot, outcome FROM requests),
missed AS (
    SELECT slot, count(outcome) AS n_requests
    FROM (SELECT unnest(generate_series(min(slot), max(slot))) AS slot FROM slotted) LEFT JOIN slotted USING (slot)
    GROUP BY slot HAVING count(*) FILTER (outcome = 'accepted') = 0
)
SELECT to_timestamp(min(slot) * 300) AS gap_start, to_timestamp((max(slot) + 1) * 300) AS gap_end,
       count(*) AS n_slots, sum(n_requests)::BIGINT AS n_failed
FROM (SELECT *, slot - row_number() OVER (ORDER BY slot) AS stretch FROM missed) GROUP BY stretch
