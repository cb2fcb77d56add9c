SELECT sk_id_curr, column_name, value, count(*) / any_value(applications) AS share
FROM (SELECT *, count(*) OVER (PARTITION BY sk_id_curr) AS applications FROM prior_apps)
    UNPIVOT (value FOR column_name IN (
        name_contract_status, code_reject_reason, name_cash_loan_purpose, name_goods_category,
        product_combination, flag_last_appl_per_contract))
GROUP BY ALL
