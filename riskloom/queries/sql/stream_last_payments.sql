WITH payments AS (
    SELECT *, days_entry_payment - days_instalment AS dpd, CASE WHEN dpd > 0 THEN dpd ELSE 0 END AS late,
           row_number() OVER (PARTITION BY sk_id_curr ORDER BY days_instalment DESC NULLS LAST, row_no) AS place
    FROM inst_records
)
SELECT sk_id_curr, max(row_no) FILTER (place = 1) AS latest_row_no,
       avg(late) FILTER (place <= 3) AS late_mean_3times, avg(late) AS late_mean_10times,
       coalesce(sum(amt_payment) FILTER (place <= 3), 0) AS paid_sum_3times,
       coalesce(sum(amt_payment), 0) AS paid_sum_10times,
       stddev_samp(days_entry_payment) FILTER (place <= 3) AS pay_day_std_3times,
       stddev_samp(days_entry_payment) AS pay_day_std_10times
FROM payments WHERE place <= 10 GROUP BY 1
