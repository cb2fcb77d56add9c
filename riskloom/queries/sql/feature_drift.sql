WITH applications AS (
    SELECT *, true AS is_base FROM train_main UNION ALL BY NAME SELECT *, false AS is_base FROM test_main
),
numbers AS (
    SELECT * EXCLUDE (sk_id_curr, target, name_contract_type, code_gender, flag_own_car, flag_own_realty,
                      name_family_status, name_education_type, name_income_type, occupation_type, organization_type)
             REPLACE (nullif(days_last_phone_change, 0) AS days_last_phone_change,
                      nullif(days_employed, 365243) AS days_employed)
    FROM applications
    WHERE code_gender IS DISTINCT FROM 'XNA'
),
ranked AS (
    SELECT *,
           2 * sum(is_base::INT) OVER (PARTITION BY feature, value IS NULL ORDER BY value)
               - sum(is_base::INT) OVER (PARTITION BY feature, value) AS twice_rank,
           sum(is_base::INT) OVER (PARTITION BY feature, value IS NULL) AS n
    FROM numbers UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (is_base))))
),
bins AS (
    SELECT feature, if(value IS NULL, 0, least(10 * twice_rank // greatest(2 * n, 1) + 1, 10))::INT AS bin,
           min(value) AS min_value, max(value) AS max_value,
           count(*) FILTER (is_base) AS train_count, count(*) FILTER (NOT is_base) AS new_count
    FROM ranked
    GROUP BY 1, 2
),
shares AS (
    SELECT *, (train_count + 0.5) / sum(train_count + 0.5) OVER (PARTITION BY feature) AS p,
           (new_count + 0.5) / sum(new_count + 0.5) OVER (PARTITION BY feature) AS q
    FROM bins
)
SELECT * EXCLUDE (p, q), ln(p / q) AS log_ratio, sum((p - q) * ln(p / q)) OVER (PARTITION BY feature) AS stability_index
FROM shares
