WITH scored AS (
    SELECT score_name, score, target, unnest([0, ((sk_id_curr % 5 + 5) % 5 + 1)::INT]) AS fold
    FROM train_main UNPIVOT (score FOR score_name IN (ext_source_1, ext_source_2, ext_source_3))
    WHERE target IS NOT NULL
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY score_name, fold ORDER BY score)
               + (count(*) OVER (PARTITION BY score_name, fold, score) - 1) / 2 AS mean_rank
    FROM scored
)
SELECT score_name, fold, sum(target)::BIGINT AS positives, sum(1 - target)::BIGINT AS negatives,
       (sum(mean_rank * target) - sum(target) * (sum(target) + 1) / 2)
           / nullif(sum(target) * sum(1 - target), 0) AS auc
FROM ranked GROUP BY ALL
