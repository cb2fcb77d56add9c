WITH applicants AS (
    SELECT * REPLACE (
        nullif(name_family_status, 'Unknown') AS name_family_status,
        nullif(organization_type, 'XNA') AS organization_type,
        nullif(days_employed, 365243) AS days_employed,
        nullif(days_last_phone_change, 0) AS days_last_phone_change)
    FROM (SELECT *, 0 AS table_no FROM train_main UNION ALL BY NAME SELECT *, 1 AS table_no FROM test_main)
    WHERE code_gender IS DISTINCT FROM 'XNA'
),
spreads AS (SELECT *, list_stddev_samp([ext_source_1, ext_source_2, ext_source_3]) AS spread FROM applicants),
fitted AS (FROM spreads WHERE table_no = 0)
SELECT sk_id_curr, coalesce(gender, -1)::INT AS gender_code, coalesce(car, -1)::INT AS car_code,
       place::INT AS organization_position, income AS organization_income,
       coalesce(spread, (SELECT avg(spread) FROM fitted)) AS ext_std
FROM spreads
LEFT JOIN (
    SELECT code_gender, row_number() OVER (ORDER BY min(sk_id_curr)) - 1 AS gender
    FROM fitted WHERE code_gender IS NOT NULL GROUP BY 1
) USING (code_gender)
LEFT JOIN (
    SELECT flag_own_car, row_number() OVER (ORDER BY min(sk_id_curr)) - 1 AS car
    FROM fitted WHERE flag_own_car IS NOT NULL GROUP BY 1
) USING (flag_own_car)
LEFT JOIN (
    SELECT organization_type, row_number() OVER (ORDER BY organization_type) - 1 AS place,
           median(amt_income_total) AS income
    FROM fitted WHERE organization_type IS NOT NULL GROUP BY 1
) USING (organization_type)
WHERE table_no = 1
