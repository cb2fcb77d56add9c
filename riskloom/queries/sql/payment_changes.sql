SELECT row_no, sk_id_curr, row_number() OVER newest AS position,
       amt_payment - lag(amt_payment) OVER newest AS payment_change,
       CASE WHEN sk_id_prev = lag(sk_id_prev) OVER newest THEN amt_payment - lag(amt_payment) OVER newest END
           AS same_loan_change
FROM inst_records WINDOW newest AS (PARTITION BY sk_id_curr ORDER BY days_instalment DESC NULLS LAST, row_no)
