WITH payments AS (
    SELECT *, days_entry_payment - days_instalment AS dpd, CASE WHEN dpd > 0 THEN dpd ELSE 0 END AS late
    FROM inst_records
)
SELECT sk_id_curr, count(*) AS instal_count, max(dpd) AS dpd_max, avg(dpd) AS dpd_mean, stddev_samp(dpd) AS dpd_std,
       max(amt_instalment - amt_payment) AS shortfall_max, coalesce(sum(amt_payment), 0) AS paid_sum,
       avg(late) FILTER (days_instalment >= -30) AS late_mean_30day,
       avg(late) FILTER (days_instalment >= -90) AS late_mean_90day,
       avg(late) FILTER (days_instalment >= -120) AS late_mean_120day,
       avg(late) FILTER (days_instalment >= -365) AS late_mean_365day
FROM payments GROUP BY 1
