SELECT sk_id_curr, sk_id_prev, count(*) AS payment_count, max(days_instalment) AS last_due_day,
       CASE WHEN last_due_day IS NOT NULL
            THEN dense_rank() OVER (PARTITION BY sk_id_curr ORDER BY last_due_day DESC NULLS LAST)
       END::INT AS recency_rank
FROM inst_records GROUP BY 1, 2
