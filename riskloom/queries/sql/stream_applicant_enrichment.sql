SELECT sk_id_curr, amt_annuity / nullif(amt_credit, 0) AS annuity_rate,
       list_avg([ext_source_1, ext_source_2, ext_source_3]) AS ext_mean, occupation_income,
       debt AS active_debt, debt / nullif(amt_credit, 0) AS debt_to_credit, dpd_max_365day
FROM test_main
LEFT JOIN (
    SELECT occupation_type, median(amt_income_total) AS occupation_income
    FROM train_main WHERE code_gender IS DISTINCT FROM 'XNA' GROUP BY 1
) USING (occupation_type)
LEFT JOIN (
    SELECT sk_id_curr, coalesce(sum(amt_credit_sum_debt), 0) AS debt
    FROM credit_history WHERE credit_active = 'Active' GROUP BY 1
) USING (sk_id_curr)
LEFT JOIN (
    SELECT sk_id_curr, max(days_entry_payment - days_instalment) AS dpd_max_365day
    FROM inst_records WHERE days_instalment >= -365 GROUP BY 1
) USING (sk_id_curr)
WHERE code_gender IS DISTINCT FROM 'XNA'
