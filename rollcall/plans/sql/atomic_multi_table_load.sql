WITH
overlong AS (
    SELECT part AS msg_partition, num AS msg_offset, count(DISTINCT pos) AS n
    FROM violations WHERE source = 'topic' GROUP BY ALL
),
days AS (
    SELECT make_timestamp(epoch_us(msg_time))::DATE AS load_date,
           sum(n_persons)::BIGINT AS n_persons, coalesce(sum(n), 0)::BIGINT AS n_overlong
    FROM topic_envelopes LEFT JOIN overlong USING (msg_partition, msg_offset) GROUP BY ALL
)
SELECT load_date,
       CASE WHEN n_overlong > 0 THEN 'rolled_back' WHEN n_persons = 0 THEN 'empty' ELSE 'committed' END AS outcome,
       n_persons, n_overlong,
       sum(if(n_overlong = 0, n_persons, 0)) OVER (ORDER BY load_date)::BIGINT AS users_rows,
       users_rows AS addresses_rows, users_rows AS logins_rows, users_rows AS contacts_rows
FROM days
