WITH labelled AS (SELECT sk_id_curr, target FROM train_main WHERE target IS NOT NULL),
signals AS (
    SELECT sk_id_curr, 'active_credit_share' AS feature, avg(if(credit_active = 'Active', 1, 0)) AS score
    FROM credit_history GROUP BY 1
    UNION ALL
    SELECT sk_id_curr, 'refused_share', avg(if(name_contract_status = 'Refused', 1, 0)) FROM prior_apps GROUP BY 1
    UNION ALL
    SELECT sk_id_curr, 'late_share_365day', avg(if(days_entry_payment > days_instalment, 1, 0))
    FROM inst_records WHERE days_instalment >= -365 GROUP BY 1
    UNION ALL
    SELECT sk_id_curr, 'pos_dpd_max', max(sk_dpd) FROM pos_balance GROUP BY 1
    UNION ALL
    SELECT sk_id_curr, 'card_balance_max', max(amt_balance) FROM cc_balance GROUP BY 1
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY feature ORDER BY score)
               + (count(*) OVER (PARTITION BY feature, score) - 1) / 2 AS mean_rank
    FROM signals JOIN labelled USING (sk_id_curr) WHERE score IS NOT NULL
),
features AS (
    SELECT unnest(['active_credit_share', 'refused_share', 'late_share_365day', 'pos_dpd_max', 'card_balance_max'])
        AS feature
)
SELECT feature, count(score) AS covered, (SELECT count(*) FROM labelled) - count(score) AS uncovered,
       (sum(mean_rank * target) - sum(target) * (sum(target) + 1) / 2)
           / nullif(sum(target) * sum(1 - target), 0) AS auc
FROM features LEFT JOIN ranked USING (feature) GROUP BY 1
