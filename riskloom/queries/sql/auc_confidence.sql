WITH scores AS (
    UNPIVOT (SELECT target, ext_source_1, ext_source_2, ext_source_3 FROM train_main WHERE target IS NOT NULL)
    ON ext_source_1, ext_source_2, ext_source_3 INTO NAME score_name VALUE score
),
-- A row's mean rank among all, less that in its own class, is the number of the other class below it.
placed AS (
    SELECT score_name, target,
           (rank() OVER (PARTITION BY score_name ORDER BY score) + count(*) OVER (PARTITION BY score_name, score) / 2
               - rank() OVER (PARTITION BY score_name, target ORDER BY score)
               - count(*) OVER (PARTITION BY score_name, target, score) / 2)
           / nullif(count(*) OVER (PARTITION BY score_name) - count(*) OVER (PARTITION BY score_name, target), 0)
           AS below
    FROM scores
)
SELECT score_name, count(*) FILTER (target = 1) AS positives, count(*) FILTER (target = 0) AS negatives,
       avg(below) FILTER (target = 1) AS auc,
       sqrt(var_samp(below) FILTER (target = 1) / positives
           + var_samp(below) FILTER (target = 0) / negatives) AS std_error,
       if(std_error IS NULL, NULL, greatest(auc - 1.959963984540054 * std_error, 0)) AS auc_low,
       if(std_error IS NULL, NULL, least(auc + 1.959963984540054 * std_error, 1)) AS auc_high
FROM placed
GROUP BY score_name
