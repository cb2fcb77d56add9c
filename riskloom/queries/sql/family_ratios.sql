WITH applicants AS (
    SELECT * FROM (FROM train_main UNION ALL BY NAME FROM test_main) WHERE code_gender IS DISTINCT FROM 'XNA'
),
own AS (SELECT *, amt_annuity / nullif(amt_credit, 0) AS rate, hour_appr_process_start AS hour FROM applicants),
prev AS (
    SELECT sk_id_curr, max(COLUMNS('^(a.*|hour.*)')) AS 'prev_\1_max', avg(COLUMNS('^(a.*|hour.*)')) AS 'prev_\1_mean',
           coalesce(sum(COLUMNS('^(a.*|hour.*)')), 0) AS 'prev_\1_sum'
    FROM (SELECT *, amt_annuity / nullif(amt_credit + 1, 0) AS annuity_credit_perc FROM prior_apps) GROUP BY 1
),
bureau AS (
    SELECT sk_id_curr, max(COLUMNS('^(amt_.*)')) AS 'bureau_\1_max', avg(COLUMNS('^(amt_.*)')) AS 'bureau_\1_mean',
           coalesce(sum(COLUMNS('^(amt_.*)')), 0) AS 'bureau_\1_sum'
    FROM credit_history GROUP BY 1
),
cc AS (
    SELECT sk_id_curr, max(COLUMNS('^(amt_.*)')) AS 'cc_\1_max', avg(COLUMNS('^(amt_.*)')) AS 'cc_\1_mean',
           coalesce(sum(COLUMNS('^(amt_.*)')), 0) AS 'cc_\1_sum'
    FROM cc_balance GROUP BY 1
)
SELECT sk_id_curr,
       prev_amt_annuity_max / nullif(amt_annuity, 0) AS prev_amt_annuity_max_perc,
       prev_amt_annuity_mean / nullif(amt_annuity, 0) AS prev_amt_annuity_mean_perc,
       prev_amt_annuity_sum / nullif(amt_annuity, 0) AS prev_amt_annuity_sum_perc,
       prev_amt_goods_price_max / nullif(amt_goods_price, 0) AS prev_amt_goods_price_max_perc,
       prev_amt_goods_price_mean / nullif(amt_goods_price, 0) AS prev_amt_goods_price_mean_perc,
       prev_amt_goods_price_sum / nullif(amt_goods_price, 0) AS prev_amt_goods_price_sum_perc,
       prev_amt_credit_max / nullif(amt_credit, 0) AS prev_amt_credit_max_perc,
       prev_amt_credit_mean / nullif(amt_credit, 0) AS prev_amt_credit_mean_perc,
       prev_amt_credit_sum / nullif(amt_credit, 0) AS prev_amt_credit_sum_perc,
       prev_annuity_credit_perc_max / nullif(rate, 0) AS prev_annuity_credit_perc_max_perc,
       prev_annuity_credit_perc_mean / nullif(rate, 0) AS prev_annuity_credit_perc_mean_perc,
       prev_annuity_credit_perc_sum / nullif(rate, 0) AS prev_annuity_credit_perc_sum_perc,
       prev_hour_appr_process_start_mean / nullif(hour, 0) AS prev_hour_appr_process_start_mean_perc,
       prev_hour_appr_process_start_sum / nullif(hour, 0) AS prev_hour_appr_process_start_sum_perc,
       bureau_amt_annuity_max / nullif(amt_annuity, 0) AS bureau_amt_annuity_max_perc,
       bureau_amt_annuity_mean / nullif(amt_annuity, 0) AS bureau_amt_annuity_mean_perc,
       bureau_amt_annuity_sum / nullif(amt_annuity, 0) AS bureau_amt_annuity_sum_perc,
       bureau_amt_credit_sum_max / nullif(amt_credit, 0) AS bureau_amt_credit_sum_max_perc,
       bureau_amt_credit_sum_mean / nullif(amt_credit, 0) AS bureau_amt_credit_sum_mean_perc,
       bureau_amt_credit_sum_sum / nullif(amt_credit, 0) AS bureau_amt_credit_sum_sum_perc,
       bureau_amt_credit_sum_debt_max / nullif(amt_credit, 0) AS bureau_amt_credit_sum_debt_max_perc,
       bureau_amt_credit_sum_debt_mean / nullif(amt_credit, 0) AS bureau_amt_credit_sum_debt_mean_perc,
       bureau_amt_credit_sum_debt_sum / nullif(amt_credit, 0) AS bureau_amt_credit_sum_debt_sum_perc,
       cc_amt_credit_limit_actual_max / nullif(amt_credit, 0) AS cc_amt_credit_limit_actual_max_perc,
       cc_amt_credit_limit_actual_mean / nullif(amt_credit, 0) AS cc_amt_credit_limit_actual_mean_perc,
       cc_amt_credit_limit_actual_sum / nullif(amt_credit, 0) AS cc_amt_credit_limit_actual_sum_perc
FROM own LEFT JOIN prev USING (sk_id_curr) LEFT JOIN bureau USING (sk_id_curr) LEFT JOIN cc USING (sk_id_curr)
