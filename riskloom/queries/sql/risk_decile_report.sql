WITH ranked AS (
    SELECT ext_source_2 AS score, target, count(*) OVER () AS n,
           2 * rank() OVER (ORDER BY score) + count(*) OVER (PARTITION BY score) - 1 AS twice_rank
    FROM train_main WHERE target IS NOT NULL AND ext_source_2 IS NOT NULL
)
SELECT ceil(5 * twice_rank / n)::INT AS decile, count(*) AS row_count, sum(target)::BIGINT AS defaults,
       avg(target) AS default_rate, min(score) AS min_score, max(score) AS max_score,
       sum(sum(target)) OVER (ORDER BY min(score) DESC) / nullif(sum(sum(target)) OVER (), 0) AS captured_share
FROM ranked GROUP BY 1
