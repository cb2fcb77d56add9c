WITH reports AS (
    SELECT 'loan' AS product, sk_id_prev, months_balance::BIGINT AS month, sk_dpd FROM pos_balance
    UNION ALL
    SELECT 'card', sk_id_prev, months_balance, sk_dpd FROM cc_balance
),
loans AS (
    SELECT product, coalesce(min(month) FILTER (sk_dpd > 30), max(month)) - min(month) AS months_on_book,
           max(sk_dpd) > 30 AS is_late
    FROM reports
    WHERE sk_id_prev IS NOT NULL AND month IS NOT NULL AND sk_dpd IS NOT NULL
    GROUP BY product, sk_id_prev
),
ages AS (
    SELECT product, months_on_book,
           (sum(count(*)) OVER (PARTITION BY product ORDER BY months_on_book DESC))::BIGINT AS at_risk,
           count(*) FILTER (is_late) AS fell_late
    FROM loans
    GROUP BY 1, 2
)
SELECT *, 1 - product(1 - fell_late / at_risk) OVER (PARTITION BY product ORDER BY months_on_book) AS late_share
FROM ages
