WITH applicants AS (FROM train_main UNION ALL BY NAME FROM test_main),
counts(source_name, column_name, row_count, value_count, match_count) AS (
    SELECT 'applicants', 'code_gender', count(*), count(code_gender),
           count(*) FILTER (code_gender = 'XNA') FROM applicants
    UNION ALL
    SELECT 'applicants', 'days_last_phone_change', count(*), count(days_last_phone_change),
           count(*) FILTER (days_last_phone_change = 0) FROM applicants
    UNION ALL
    SELECT 'applicants', 'name_family_status', count(*), count(name_family_status),
           count(*) FILTER (name_family_status = 'Unknown') FROM applicants
    UNION ALL
    SELECT 'applicants', 'organization_type', count(*), count(organization_type),
           count(*) FILTER (organization_type = 'XNA') FROM applicants
    UNION ALL
    SELECT 'applicants', 'days_employed', count(*), count(days_employed),
           count(*) FILTER (days_employed = 365243) FROM applicants
    UNION ALL
    SELECT 'credit_history', 'days_credit_enddate', count(*), count(days_credit_enddate),
           count(*) FILTER (days_credit_enddate < -40000) FROM credit_history
    UNION ALL
    SELECT 'credit_history', 'days_credit_update', count(*), count(days_credit_update),
           count(*) FILTER (days_credit_update < -40000) FROM credit_history
    UNION ALL
    SELECT 'credit_history', 'days_enddate_fact', count(*), count(days_enddate_fact),
           count(*) FILTER (days_enddate_fact < -40000) FROM credit_history
    UNION ALL
    SELECT 'prior_apps', 'days_first_drawing', count(*), count(days_first_drawing),
           count(*) FILTER (days_first_drawing = 365243) FROM prior_apps
    UNION ALL
    SELECT 'prior_apps', 'days_first_due', count(*), count(days_first_due),
           count(*) FILTER (days_first_due = 365243) FROM prior_apps
    UNION ALL
    SELECT 'prior_apps', 'days_last_due_1st_version', count(*), count(days_last_due_1st_version),
           count(*) FILTER (days_last_due_1st_version = 365243) FROM prior_apps
    UNION ALL
    SELECT 'prior_apps', 'days_last_due', count(*), count(days_last_due),
           count(*) FILTER (days_last_due = 365243) FROM prior_apps
    UNION ALL
    SELECT 'prior_apps', 'days_termination', count(*), count(days_termination),
           count(*) FILTER (days_termination = 365243) FROM prior_apps
    UNION ALL
    SELECT 'cc_balance', 'amt_drawings_atm_current', count(*), count(amt_drawings_atm_current),
           count(*) FILTER (amt_drawings_atm_current < 0) FROM cc_balance
    UNION ALL
    SELECT 'cc_balance', 'amt_drawings_current', count(*), count(amt_drawings_current),
           count(*) FILTER (amt_drawings_current < 0) FROM cc_balance
)
SELECT source_name, column_name, if(column_name = 'code_gender', 'drop', 'blank') AS action, row_count,
       row_count - value_count AS null_count, match_count
FROM counts
