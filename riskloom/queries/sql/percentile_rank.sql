SELECT sk_id_curr, score,
       CASE WHEN score IS NOT NULL THEN
           (rank() OVER (ORDER BY score) + (count(*) OVER (PARTITION BY score) - 1) / 2) / count(score) OVER ()
       END AS pct_rank
FROM (SELECT sk_id_curr, ext_source_2 AS score FROM (FROM train_main UNION ALL BY NAME FROM test_main))
