WITH ranks AS (
    SELECT sk_id_curr, score,
           (rank() OVER (PARTITION BY name ORDER BY score) + (count(*) OVER (PARTITION BY name, score) - 1) / 2)
               / count(score) OVER (PARTITION BY name) AS pct_rank
    FROM (FROM train_main UNION ALL BY NAME FROM test_main)
    UNPIVOT INCLUDE NULLS (score FOR name IN (ext_source_1, ext_source_2, ext_source_3))
)
SELECT sk_id_curr, count(score)::INT AS score_count, avg(pct_rank) FILTER (score IS NOT NULL) AS blend
FROM ranks GROUP BY 1
