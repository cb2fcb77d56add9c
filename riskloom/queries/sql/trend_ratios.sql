WITH applicants AS (
    SELECT * FROM (FROM train_main UNION ALL BY NAME FROM test_main) WHERE code_gender IS DISTINCT FROM 'XNA'
),
payments AS (
    SELECT *, days_entry_payment - days_instalment AS dpd, CASE WHEN dpd > 0 THEN dpd ELSE 0 END AS late,
           row_number() OVER (PARTITION BY sk_id_curr ORDER BY days_instalment DESC NULLS LAST, row_no) AS place
    FROM inst_records
),
repayment AS (
    SELECT sk_id_curr, avg(late) FILTER (days_instalment >= -120) AS late_120,
           avg(late) FILTER (days_instalment >= -365) AS late_365,
           max(dpd) FILTER (days_instalment >= -30) AS max_30, max(dpd) FILTER (days_instalment >= -120) AS max_120,
           max(dpd) FILTER (days_instalment >= -365) AS max_365, max(dpd) AS max_all,
           stddev_samp(days_entry_payment) FILTER (place <= 3) AS std_3,
           stddev_samp(days_entry_payment) FILTER (place <= 10) AS std_10
    FROM payments GROUP BY 1
),
loans AS (
    SELECT sk_id_curr, avg(cnt_instalment_future) FILTER (abs(months_balance) <= 2) AS future_2,
           avg(cnt_instalment_future) FILTER (abs(months_balance) BETWEEN 3 AND 4) AS future_4,
           avg(cnt_instalment_future) FILTER (abs(months_balance) BETWEEN 5 AND 12) AS future_12
    FROM pos_balance GROUP BY 1
)
SELECT sk_id_curr, future_2 / nullif(future_4, 0) AS future_2mon_to_4mon,
       future_4 / nullif(future_12, 0) AS future_4mon_to_12mon,
       late_120 / nullif(late_365, 0) AS late_120day_to_365day,
       max_120 / nullif(max_365, 0) AS dpd_max_120day_to_365day,
       max_120 / nullif(max_all, 0) AS dpd_max_120day_to_all,
       max_30 / nullif(max_365, 0) AS dpd_max_30day_to_365day,
       max_30 / nullif(max_120, 0) AS dpd_max_30day_to_120day,
       max_30 / nullif(max_all, 0) AS dpd_max_30day_to_all,
       std_3 / nullif(std_10, 0) AS pay_day_std_3_to_10
FROM applicants LEFT JOIN repayment USING (sk_id_curr) LEFT JOIN loans USING (sk_id_curr)
