WITH applicants AS (
    SELECT * REPLACE (
        nullif(name_family_status, 'Unknown') AS name_family_status,
        nullif(organization_type, 'XNA') AS organization_type,
        nullif(days_employed, 365243) AS days_employed,
        nullif(days_last_phone_change, 0) AS days_last_phone_change)
    FROM (SELECT *, 0 AS table_no FROM train_main UNION ALL BY NAME SELECT *, 1 AS table_no FROM test_main)
    WHERE code_gender IS DISTINCT FROM 'XNA'
),
texts AS (
    SELECT 'applicants' AS source_name, column_name, value, [table_no, sk_id_curr] AS place
    FROM applicants UNPIVOT (value FOR column_name IN (
        code_gender, flag_own_car, flag_own_realty, name_family_status,
        name_contract_type, name_education_type, name_income_type, occupation_type, organization_type))
    UNION ALL
    SELECT 'credit_history', column_name, value, [sk_id_bureau]
    FROM credit_history UNPIVOT (value FOR column_name IN (credit_active, credit_currency, credit_type))
    UNION ALL
    SELECT 'credit_history_monthly', 'status', status, [row_no] FROM credit_history_monthly
    UNION ALL
    SELECT 'prior_apps', column_name, value, [sk_id_prev]
    FROM prior_apps UNPIVOT (value FOR column_name IN (
        name_contract_status, code_reject_reason, name_cash_loan_purpose, name_goods_category,
        product_combination, flag_last_appl_per_contract))
    UNION ALL
    SELECT 'pos_balance', 'name_contract_status', name_contract_status, [row_no] FROM pos_balance
)
SELECT source_name, column_name, value, count(*) AS row_count,
       (row_number() OVER (PARTITION BY source_name, column_name ORDER BY value) - 1)::INT AS sorted_code,
       (row_number() OVER (PARTITION BY source_name, column_name ORDER BY min(place)) - 1)::INT AS first_seen_code
FROM texts WHERE value IS NOT NULL GROUP BY 1, 2, 3
