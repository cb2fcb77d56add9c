WITH applicants AS (
    SELECT * FROM (FROM train_main UNION ALL BY NAME FROM test_main) WHERE code_gender IS DISTINCT FROM 'XNA'
),
loans AS (
    SELECT sk_id_curr, sk_id_prev FROM prior_apps UNION SELECT sk_id_curr, sk_id_prev FROM pos_balance
    UNION SELECT sk_id_curr, sk_id_prev FROM inst_records UNION SELECT sk_id_curr, sk_id_prev FROM cc_balance
)
SELECT sk_id_curr, credit_rows, monthly_rows, prior_rows, pos_rows, inst_rows, card_rows, loan_count,
       list_count([credit_rows, monthly_rows, prior_rows, pos_rows, inst_rows, card_rows])::INT AS source_count
FROM applicants
LEFT JOIN (SELECT sk_id_curr, count(*) AS credit_rows FROM credit_history GROUP BY 1) USING (sk_id_curr)
LEFT JOIN (
    SELECT sk_id_curr, count(*) AS monthly_rows
    FROM credit_history JOIN credit_history_monthly USING (sk_id_bureau) GROUP BY 1
) USING (sk_id_curr)
LEFT JOIN (SELECT sk_id_curr, count(*) AS prior_rows FROM prior_apps GROUP BY 1) USING (sk_id_curr)
LEFT JOIN (SELECT sk_id_curr, count(*) AS pos_rows FROM pos_balance GROUP BY 1) USING (sk_id_curr)
LEFT JOIN (SELECT sk_id_curr, count(*) AS inst_rows FROM inst_records GROUP BY 1) USING (sk_id_curr)
LEFT JOIN (SELECT sk_id_curr, count(*) AS card_rows FROM cc_balance GROUP BY 1) USING (sk_id_curr)
LEFT JOIN (SELECT sk_id_curr, count(*) AS loan_count FROM loans GROUP BY 1) USING (sk_id_curr)
