WITH credits AS (
    SELECT sk_id_curr, sk_id_bureau, count(*) AS months, avg(if(status = 'current', 1, 0)) AS share,
           min(abs(months_balance)) AS newest, max(abs(months_balance)) AS oldest
    FROM credit_history_monthly JOIN credit_history USING (sk_id_bureau) GROUP BY 1, 2
)
SELECT sk_id_curr, count(*) AS credit_count, sum(months)::BIGINT AS month_count, avg(share) AS current_share,
       min(newest) AS newest_age, max(oldest) AS oldest_age
FROM credits GROUP BY 1
