WITH marked AS (
    SELECT * FROM prior_apps
    LEFT JOIN (SELECT sk_id_prev, avg(dpd_bool) AS dpd_bool FROM inst_outcomes GROUP BY 1) USING (sk_id_prev)
    LEFT JOIN (SELECT sk_id_prev, avg(sk_dpd_diff) AS sk_dpd_diff FROM cc_outcomes GROUP BY 1) USING (sk_id_prev)
    LEFT JOIN (SELECT sk_id_prev, avg(pos_target) AS pos_target FROM pos_outcomes GROUP BY 1) USING (sk_id_prev)
),
pairs AS (
    SELECT sk_id_prev, column_name, value, measure, x
    FROM marked
    UNPIVOT (value FOR column_name IN (
        code_reject_reason, name_cash_loan_purpose, name_goods_category, product_combination))
    UNPIVOT INCLUDE NULLS (x FOR measure IN (
        amt_annuity, amt_application, amt_credit, amt_down_payment, dpd_bool, sk_dpd_diff, pos_target))
)
SELECT column_name, value, measure, count(x) AS value_count, avg(x) AS mean_value FROM pairs GROUP BY ALL
