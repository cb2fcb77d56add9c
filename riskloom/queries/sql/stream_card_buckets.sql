SELECT sk_id_curr,
       CASE WHEN abs(months_balance) <= 2 THEN '2mon' WHEN abs(months_balance) <= 4 THEN '4mon'
            WHEN abs(months_balance) <= 12 THEN '12mon' WHEN abs(months_balance) <= 24 THEN '24mon'
            WHEN abs(months_balance) <= 36 THEN '36mon' WHEN abs(months_balance) > 36 THEN 'above' END AS bucket,
       count(*) AS row_count, avg(amt_balance) AS balance_mean, max(sk_dpd) AS dpd_max,
       avg(amt_drawings_current / nullif(cnt_drawings_current, 0)) FILTER (amt_drawings_current >= 0)
           AS per_drawing_mean,
       coalesce(sum(amt_drawings_current) FILTER (amt_drawings_current >= 0), 0) AS drawings_sum
FROM cc_balance WHERE months_balance IS NOT NULL GROUP BY 1, 2
