WITH scored AS (
    SELECT column_name, value, ext_source_2 AS score, target
    FROM train_main UNPIVOT (value FOR column_name IN (
        name_contract_type, name_education_type, name_income_type, occupation_type, organization_type))
    WHERE target IS NOT NULL AND ext_source_2 IS NOT NULL
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY column_name, value ORDER BY score)
               + (count(*) OVER (PARTITION BY column_name, value, score) - 1) / 2 AS mean_rank
    FROM scored
)
SELECT column_name, value, count(*) AS row_count, avg(target) AS default_rate,
       (sum(mean_rank * target) - sum(target) * (sum(target) + 1) / 2)
           / nullif(sum(target) * sum(1 - target), 0) AS auc
FROM ranked GROUP BY ALL
