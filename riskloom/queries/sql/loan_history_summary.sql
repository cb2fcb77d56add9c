SELECT sk_id_prev, sk_id_curr, payment_count, paid_sum, days_late_mean,
       paid_sum / nullif(amt_credit + 1, 0) AS paid_to_credit, pos_months, card_months, pos_dpd_max, card_dpd_max
FROM prior_apps
LEFT JOIN (
    SELECT sk_id_prev, count(*) AS payment_count, coalesce(sum(amt_payment), 0) AS paid_sum,
           avg(if(days_entry_payment > days_instalment, days_entry_payment - days_instalment, 0)) AS days_late_mean
    FROM inst_records GROUP BY 1
) USING (sk_id_prev)
LEFT JOIN (
    SELECT sk_id_prev, count(*) AS pos_months, max(sk_dpd) AS pos_dpd_max FROM pos_balance GROUP BY 1
) USING (sk_id_prev)
LEFT JOIN (
    SELECT sk_id_prev, count(*) AS card_months, max(sk_dpd) AS card_dpd_max FROM cc_balance GROUP BY 1
) USING (sk_id_prev)
