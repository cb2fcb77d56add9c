WITH names AS (
    SELECT 'application_' || column_name || '_' || value AS raw_name
    FROM (FROM train_main UNION ALL BY NAME FROM test_main)
    UNPIVOT (value FOR column_name IN (organization_type, occupation_type, name_income_type))
    UNION
    SELECT 'bureau_' || column_name || '_' || value
    FROM credit_history UNPIVOT (value FOR column_name IN (credit_active, credit_type))
    UNION
    SELECT 'prev_' || column_name || '_' || value
    FROM prior_apps UNPIVOT (value FOR column_name IN (
        name_contract_status, code_reject_reason, name_cash_loan_purpose, name_goods_category,
        product_combination, flag_last_appl_per_contract))
)
SELECT raw_name, regexp_replace(raw_name, '[{}\[\]",:]+', '_', 'g') AS clean_name,
       count(*) OVER (PARTITION BY translate(clean_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))
           > 1 AS collides
FROM names
