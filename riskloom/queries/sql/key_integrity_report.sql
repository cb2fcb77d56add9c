WITH links(table_name, key_column, distinct_rows) AS (VALUES
    ('credit_history', 'sk_id_curr',
     (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (sk_id_bureau) FROM credit_history))),
    ('prior_apps', 'sk_id_curr',
     (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (sk_id_prev) FROM prior_apps))),
    ('pos_balance', 'sk_id_curr',
     (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (row_no) FROM pos_balance))),
    ('inst_records', 'sk_id_curr',
     (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (row_no) FROM inst_records))),
    ('cc_balance', 'sk_id_curr',
     (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (row_no) FROM cc_balance))),
    ('pos_balance', 'sk_id_prev',
     (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (row_no) FROM pos_balance))),
    ('inst_records', 'sk_id_prev',
     (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (row_no) FROM inst_records))),
    ('cc_balance', 'sk_id_prev',
     (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (row_no) FROM cc_balance))),
    ('credit_history_monthly', 'sk_id_bureau',
     (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (row_no) FROM credit_history_monthly)))
),
keys(table_name, key_column, key, n) AS (
    SELECT 'credit_history', 'sk_id_curr', sk_id_curr, count(*) FROM credit_history GROUP BY 3
    UNION ALL SELECT 'prior_apps', 'sk_id_curr', sk_id_curr, count(*) FROM prior_apps GROUP BY 3
    UNION ALL SELECT 'pos_balance', 'sk_id_curr', sk_id_curr, count(*) FROM pos_balance GROUP BY 3
    UNION ALL SELECT 'inst_records', 'sk_id_curr', sk_id_curr, count(*) FROM inst_records GROUP BY 3
    UNION ALL SELECT 'cc_balance', 'sk_id_curr', sk_id_curr, count(*) FROM cc_balance GROUP BY 3
    UNION ALL SELECT 'pos_balance', 'sk_id_prev', sk_id_prev, count(*) FROM pos_balance GROUP BY 3
    UNION ALL SELECT 'inst_records', 'sk_id_prev', sk_id_prev, count(*) FROM inst_records GROUP BY 3
    UNION ALL SELECT 'cc_balance', 'sk_id_prev', sk_id_prev, count(*) FROM cc_balance GROUP BY 3
    UNION ALL SELECT 'credit_history_monthly', 'sk_id_bureau', sk_id_bureau, count(*) FROM credit_history_monthly GROUP BY 3
),
parents(key_column, key, known) AS (
    SELECT 'sk_id_curr', sk_id_curr, true FROM train_main
    UNION SELECT 'sk_id_curr', sk_id_curr, true FROM test_main
    UNION SELECT 'sk_id_prev', sk_id_prev, true FROM prior_apps
    UNION SELECT 'sk_id_bureau', sk_id_bureau, true FROM credit_history
)
SELECT table_name, key_column, coalesce(sum(n), 0)::BIGINT AS row_count, count(n) AS key_count,
       count(n) FILTER (known IS NULL) AS orphan_keys, coalesce(sum(n) FILTER (known IS NULL), 0)::BIGINT AS orphan_rows,
       coalesce(max(n), 0) AS largest_key_rows, row_count - any_value(distinct_rows) AS repeated_rows
FROM links LEFT JOIN keys USING (table_name, key_column) LEFT JOIN parents USING (key_column, key)
GROUP BY 1, 2
