WITH months AS (
    SELECT sk_id_curr, coalesce(name_contract_status, 'nan') AS status,
           CASE WHEN abs(months_balance) <= 2 THEN '2mon' WHEN abs(months_balance) <= 4 THEN '4mon'
                WHEN abs(months_balance) <= 12 THEN '12mon' WHEN abs(months_balance) <= 24 THEN '24mon'
                WHEN abs(months_balance) <= 36 THEN '36mon' WHEN abs(months_balance) > 36 THEN 'above' END AS bucket
    FROM pos_balance
)
SELECT sk_id_curr, bucket, status, count(*) / sum(count(*)) OVER (PARTITION BY sk_id_curr, bucket) AS share
FROM (FROM months WHERE bucket IS NOT NULL UNION ALL SELECT sk_id_curr, status, 'total' FROM months)
GROUP BY 1, 2, 3
