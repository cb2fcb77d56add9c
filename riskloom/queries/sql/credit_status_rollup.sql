WITH codes AS (
    SELECT status, row_number() OVER (ORDER BY min(row_no)) - 1 AS number
    FROM credit_history_monthly WHERE status IS NOT NULL GROUP BY 1
),
reports AS (
    SELECT sk_id_bureau, months_balance, coalesce(number, -1) AS code,
           CASE WHEN abs(months_balance) <= 2 THEN '2mon' WHEN abs(months_balance) <= 4 THEN '4mon'
                WHEN abs(months_balance) <= 12 THEN '12mon' WHEN abs(months_balance) <= 24 THEN '24mon'
                WHEN abs(months_balance) <= 36 THEN '36mon' WHEN abs(months_balance) > 36 THEN 'above' END AS bucket
    FROM credit_history_monthly LEFT JOIN codes USING (status)
),
profiles AS (
    SELECT sk_id_bureau,
           (max(code) FILTER (bucket = '2mon'))::DOUBLE AS max_status_2mon,
           (max(code) FILTER (bucket = '4mon'))::DOUBLE AS max_status_4mon,
           (max(code) FILTER (bucket = '12mon'))::DOUBLE AS max_status_12mon,
           (max(code) FILTER (bucket = '24mon'))::DOUBLE AS max_status_24mon,
           (max(code) FILTER (bucket = '36mon'))::DOUBLE AS max_status_36mon,
           (max(code) FILTER (bucket = 'above'))::DOUBLE AS max_status_above,
           (avg(code) FILTER (bucket = '2mon'))::DOUBLE AS mean_status_2mon,
           (avg(code) FILTER (bucket = '4mon'))::DOUBLE AS mean_status_4mon,
           (avg(code) FILTER (bucket = '12mon'))::DOUBLE AS mean_status_12mon,
           (avg(code) FILTER (bucket = '24mon'))::DOUBLE AS mean_status_24mon,
           (avg(code) FILTER (bucket = '36mon'))::DOUBLE AS mean_status_36mon,
           (avg(code) FILTER (bucket = 'above'))::DOUBLE AS mean_status_above,
           (stddev_samp(code) FILTER (bucket = '2mon'))::DOUBLE AS std_status_2mon,
           (stddev_samp(code) FILTER (bucket = '4mon'))::DOUBLE AS std_status_4mon,
           (stddev_samp(code) FILTER (bucket = '12mon'))::DOUBLE AS std_status_12mon,
           (stddev_samp(code) FILTER (bucket = '24mon'))::DOUBLE AS std_status_24mon,
           (stddev_samp(code) FILTER (bucket = '36mon'))::DOUBLE AS std_status_36mon,
           (stddev_samp(code) FILTER (bucket = 'above'))::DOUBLE AS std_status_above,
           min(abs(months_balance))::DOUBLE AS months_balance_min,
           max(abs(months_balance))::DOUBLE AS months_balance_max,
           count(*) AS months_balance_size
    FROM reports GROUP BY 1
)
SELECT sk_id_curr, avg(COLUMNS('^(.*_status_.*|months_balance_.*)$')) AS '\1_mean'
FROM credit_history LEFT JOIN profiles USING (sk_id_bureau) GROUP BY 1
