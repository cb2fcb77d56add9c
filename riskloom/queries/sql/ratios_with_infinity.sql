WITH ratios AS (
    SELECT sk_id_curr,
           CASE WHEN amt_credit_sum <> 0 THEN amt_credit_sum_debt / amt_credit_sum
                WHEN amt_credit_sum = 0 AND amt_credit_sum_debt > 0 THEN 'inf'::DOUBLE
                WHEN amt_credit_sum = 0 AND amt_credit_sum_debt < 0 THEN '-inf'::DOUBLE END AS x
    FROM credit_history
)
SELECT sk_id_curr, max(x) AS ratio_max, min(x) AS ratio_min,
       CASE count(DISTINCT x) FILTER (isinf(x))
            WHEN 0 THEN avg(x) FILTER (isfinite(x)) WHEN 1 THEN max(x) FILTER (isinf(x)) END AS ratio_mean,
       avg(x) FILTER (isfinite(x)) AS finite_mean, count(*) FILTER (isinf(x)) AS infinite_count
FROM ratios GROUP BY 1
