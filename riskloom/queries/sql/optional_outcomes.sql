SELECT sk_id_prev, sk_id_curr, dpd_bool, NULL::DOUBLE AS sk_dpd_diff, pos_target
FROM prior_apps
LEFT JOIN (SELECT sk_id_prev, avg(dpd_bool) AS dpd_bool FROM inst_outcomes GROUP BY 1) USING (sk_id_prev)
LEFT JOIN (SELECT sk_id_prev, avg(pos_target) AS pos_target FROM pos_outcomes GROUP BY 1) USING (sk_id_prev)
