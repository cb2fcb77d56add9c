WITH applicants AS (
    SELECT * REPLACE (
        nullif(name_family_status, 'Unknown') AS name_family_status,
        nullif(organization_type, 'XNA') AS organization_type,
        nullif(days_employed, 365243) AS days_employed,
        nullif(days_last_phone_change, 0) AS days_last_phone_change)
    FROM (SELECT *, 0 AS table_no FROM train_main UNION ALL BY NAME SELECT *, 1 AS table_no FROM test_main)
    WHERE code_gender IS DISTINCT FROM 'XNA'
)
SELECT column_name, value, measure, count(x) AS value_count, median(x) AS median_value
FROM applicants
UNPIVOT (value FOR column_name IN (
    name_contract_type, name_education_type, name_income_type, occupation_type, organization_type))
UNPIVOT INCLUDE NULLS (x FOR measure IN (amt_income_total, amt_credit, amt_annuity))
GROUP BY ALL
