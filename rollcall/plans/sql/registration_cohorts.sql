SELECT country, cohort_month, count(*) AS n_accounts,
       sum(count(*)) OVER (PARTITION BY country ORDER BY cohort_month)::BIGINT AS n_cumulative
FROM (
    SELECT country,
           date_trunc('month', try_cast(regexp_extract(registered_date, '^\d{4}-\d\d-\d\d') AS DATE))::DATE
               AS cohort_month
    FROM accounts WHERE registered_date NOT LIKE '0000%'
)
WHERE cohort_month IS NOT NULL GROUP BY country, cohort_month
