SELECT sk_id_prev, sk_id_curr,
       nullif(days_first_drawing, 365243) AS days_first_drawing,
       nullif(days_first_due, 365243) AS days_first_due,
       nullif(days_last_due_1st_version, 365243) AS days_last_due_1st_version,
       nullif(days_last_due, 365243) AS days_last_due,
       nullif(days_termination, 365243) AS days_termination,
       amt_application / nullif(amt_credit + 1, 0) AS app_credit_perc,
       amt_application / nullif(amt_goods_price + 1, 0) AS app_coods_perc,
       amt_annuity / nullif(amt_credit + 1, 0) AS annuity_credit_perc,
       amt_credit / nullif(amt_goods_price + 1, 0) AS goods_price_credit_perc
FROM prior_apps
