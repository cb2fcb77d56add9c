WITH scored AS (
    SELECT score_name, score, target, unnest([0, ((sk_id_curr % 5 + 5) % 5 + 1)::INT]) AS fold
    FROM train_main UNPIVOT (score FOR score_name IN (ext_source_1, ext_source_2, ext_source_3))
    WHERE target IS NOT NULL
),
ranked AS (
    SELECT *, avg(target) OVER (PARTITION BY score_name, fold ORDER BY score DESC) AS hit_rate,
           rank() OVER (PARTITION BY score_name, fold ORDER BY score)
               + (count(*) OVER (PARTITION BY score_name, fold, score) - 1) / 2 AS mean_rank
    FROM scored
),
metrics AS (
    SELECT score_name, fold, avg(hit_rate) FILTER (target = 1) AS average_precision,
           (sum(mean_rank * target) - sum(target) * (sum(target) + 1) / 2)
               / nullif(sum(target) * sum(1 - target), 0) AS auc
    FROM ranked GROUP BY ALL
),
listed AS (
    SELECT score_name, unnest(['auc', 'average_precision']) AS metric
    FROM (SELECT unnest(['ext_source_1', 'ext_source_2', 'ext_source_3']) AS score_name)
)
SELECT score_name, metric, max(x) FILTER (fold = 0) AS pooled, (count(x) FILTER (fold > 0))::INT AS fold_count,
       avg(x) FILTER (fold > 0) AS fold_mean, stddev_pop(x) FILTER (fold > 0) AS fold_std
FROM listed LEFT JOIN (FROM metrics UNPIVOT (x FOR metric IN (auc, average_precision))) USING (score_name, metric)
GROUP BY ALL
