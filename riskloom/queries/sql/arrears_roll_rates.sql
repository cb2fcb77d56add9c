WITH reports AS (
    SELECT 'loan' AS product, sk_id_prev, months_balance::BIGINT AS month, sk_dpd FROM pos_balance
    UNION ALL
    SELECT 'card', sk_id_prev, months_balance, sk_dpd FROM cc_balance
),
states AS (
    SELECT product, sk_id_prev, month,
           CASE WHEN max(sk_dpd) > 90 THEN 'late_over_90' WHEN max(sk_dpd) > 60 THEN 'late_61_90'
                WHEN max(sk_dpd) > 30 THEN 'late_31_60' WHEN max(sk_dpd) > 0 THEN 'late_1_30'
                ELSE 'current' END AS state
    FROM reports
    WHERE sk_dpd IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT a.product, a.state AS from_state, b.state AS to_state, count(*) AS loan_months,
       count(*) / sum(count(*)) OVER (PARTITION BY a.product, a.state) AS share
FROM states a
JOIN states b ON a.product = b.product AND a.sk_id_prev = b.sk_id_prev AND a.month + 1 = b.month
GROUP BY 1, 2, 3
