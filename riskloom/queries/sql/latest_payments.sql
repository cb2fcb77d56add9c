SELECT sk_id_curr, (row_number() OVER newest)::INT AS position, row_no, sk_id_prev, days_instalment, amt_payment,
       CASE WHEN days_entry_payment > days_instalment THEN days_entry_payment - days_instalment ELSE 0 END AS days_late
FROM inst_records WINDOW newest AS (PARTITION BY sk_id_curr ORDER BY days_instalment DESC NULLS LAST, row_no)
QUALIFY row_number() OVER newest <= 10
