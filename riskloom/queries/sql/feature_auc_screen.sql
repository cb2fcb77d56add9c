WITH numbers AS (
    SELECT * EXCLUDE (
        sk_id_curr, code_gender, flag_own_car, flag_own_realty, name_family_status,
        name_contract_type, name_education_type, name_income_type, occupation_type, organization_type)
    REPLACE (nullif(days_employed, 365243) AS days_employed, nullif(days_last_phone_change, 0) AS days_last_phone_change)
    FROM train_main WHERE target IS NOT NULL
),
features AS (
    SELECT feature, value_count
    FROM (SELECT count(COLUMNS(* EXCLUDE (target))) FROM numbers) UNPIVOT (value_count FOR feature IN (COLUMNS(*)))
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY feature ORDER BY score)
               + (count(*) OVER (PARTITION BY feature, score) - 1) / 2 AS mean_rank
    FROM numbers UNPIVOT (score FOR feature IN (COLUMNS(* EXCLUDE (target))))
)
SELECT feature, value_count, count(DISTINCT score) AS distinct_count,
       (sum(mean_rank * target) - sum(target) * (sum(target) + 1) / 2)
           / nullif(sum(target) * sum(1 - target), 0) AS auc
FROM features LEFT JOIN ranked USING (feature) GROUP BY ALL
