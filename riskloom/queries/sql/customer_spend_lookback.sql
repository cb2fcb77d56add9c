WITH dated AS (
    SELECT o_custkey AS c_custkey, o_orderdate::DATE - DATE '2001-08-01' AS day,
           CASE WHEN NOT isnan(o_totalprice) THEN o_totalprice ELSE 0 END AS price
    FROM orders
),
periods AS (
    SELECT c_custkey,
           nullif(count(*) FILTER (day >= -30), 0) AS orders_30day,
           nullif(count(*) FILTER (day >= -90), 0) AS orders_90day,
           nullif(count(*) FILTER (day >= -120), 0) AS orders_120day,
           nullif(count(*) FILTER (day >= -365), 0) AS orders_365day,
           count(*) AS orders_all,
           sum(price) FILTER (day >= -30) AS spend_30day,
           sum(price) FILTER (day >= -90) AS spend_90day,
           sum(price) FILTER (day >= -120) AS spend_120day,
           sum(price) FILTER (day >= -365) AS spend_365day,
           sum(price) AS spend_all
    FROM dated GROUP BY 1
)
SELECT c_custkey, periods.* EXCLUDE (c_custkey), spend_30day / nullif(spend_365day, 0) AS spend_30day_to_365day,
       spend_120day / nullif(spend_all, 0) AS spend_120day_to_all
FROM customer LEFT JOIN periods USING (c_custkey)
