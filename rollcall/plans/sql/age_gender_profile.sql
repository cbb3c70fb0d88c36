SELECT country, gender, age_band, count(*) AS n_accounts, count(*) / sum(count(*)) OVER (PARTITION BY country) AS share
FROM (
    SELECT country, nullif(lower(replace(trim(gender, ' '), 'İ', 'i̇')), '') AS gender,
           if(dob_age BETWEEN 0 AND 120, dob_age // 10 * 10, NULL) AS age_band
    FROM accounts
)
GROUP BY country, gender, age_band
