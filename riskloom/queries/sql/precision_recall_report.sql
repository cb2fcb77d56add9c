WITH scored AS (
    SELECT ext_source_2 AS score, target, unnest([0, ((sk_id_curr % 5 + 5) % 5 + 1)::INT]) AS fold
    FROM train_main WHERE target IS NOT NULL AND ext_source_2 IS NOT NULL
),
steps AS (
    SELECT DISTINCT fold, dense_rank() OVER falling AS point, score AS threshold,
           sum(target) OVER falling AS hits, sum(1 - target) OVER falling AS false_alarms,
           sum(target) OVER (PARTITION BY fold) AS positives, sum(1 - target) OVER (PARTITION BY fold) AS negatives
    FROM scored WINDOW falling AS (PARTITION BY fold ORDER BY score DESC)
),
points AS (FROM steps UNION ALL SELECT fold, 0, NULL, 0, 0, positives, negatives FROM steps WHERE point = 1)
SELECT fold, point, threshold, if(point = 0, 1, hits / (hits + false_alarms)) AS "precision",
       hits / nullif(positives, 0) AS recall
FROM points
