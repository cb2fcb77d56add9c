WITH held AS (
    SELECT sk_id_curr, column_name || '_' || coalesce(value, 'nan') AS indicator, count(*) AS matches
    FROM credit_history UNPIVOT INCLUDE NULLS (value FOR column_name IN (credit_active, credit_type)) GROUP BY ALL
),
indicators AS (SELECT indicator FROM held UNION SELECT unnest(['credit_active_nan', 'credit_type_nan'])),
cells AS (
    SELECT sk_id_curr, credits, unnest((SELECT list(indicator) FROM indicators)) AS indicator
    FROM (SELECT sk_id_curr, count(*) AS credits FROM credit_history GROUP BY 1)
)
SELECT sk_id_curr, indicator, coalesce(matches, 0) / credits AS share
FROM cells LEFT JOIN held USING (sk_id_curr, indicator)
