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
    SELECT sk_id_curr, unnest(range(6)) AS column_no,
           unnest(['name_contract_type', 'name_family_status', 'name_education_type', 'name_income_type',
                   'occupation_type', 'organization_type']) AS column_name,
           unnest([name_contract_type, name_family_status, name_education_type, name_income_type,
                   occupation_type, organization_type]) AS value
    FROM applicants
)
SELECT sk_id_curr, (dense_rank() OVER (ORDER BY column_no, value) - 1)::INT AS position,
       'application_' || column_name || '_' || value AS indicator
FROM texts WHERE value IS NOT NULL
