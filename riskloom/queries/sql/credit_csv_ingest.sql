WITH fields AS (
    SELECT row_no, [
        CASE WHEN text NOT IN ('', 'NA', 'N/A', 'null', 'None', 'NaN') THEN text END
        FOR text IN [
            if(starts_with(piece, '"'), replace(piece[2:-2], '""', '"'), piece)
            FOR piece IN regexp_extract_all(csv_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)]] AS f
    FROM credit_csv_lines
    WHERE regexp_full_match(csv_line || ',', '(("([^"]|"")*"|[^",]*),){17}')
),
records AS (
    SELECT row_no,
           try_cast(f[1] AS BIGINT) AS sk_id_bureau,
           try_cast(f[2] AS BIGINT) AS sk_id_curr,
           try_cast(f[3] AS INT) AS days_credit,
           try_cast(f[4] AS INT) AS credit_day_overdue,
           try_cast(f[5] AS INT) AS cnt_credit_prolong,
           try_cast(f[6] AS DOUBLE) AS days_credit_enddate,
           try_cast(f[7] AS DOUBLE) AS days_credit_update,
           try_cast(f[8] AS DOUBLE) AS days_enddate_fact,
           try_cast(f[9] AS DOUBLE) AS amt_credit_sum,
           try_cast(f[10] AS DOUBLE) AS amt_credit_sum_debt,
           try_cast(f[11] AS DOUBLE) AS amt_credit_sum_limit,
           try_cast(f[12] AS DOUBLE) AS amt_credit_sum_overdue,
           try_cast(f[13] AS DOUBLE) AS amt_credit_max_overdue,
           try_cast(f[14] AS DOUBLE) AS amt_annuity,
           try_cast(f[15] AS VARCHAR) AS credit_active,
           try_cast(f[16] AS VARCHAR) AS credit_currency,
           try_cast(f[17] AS VARCHAR) AS credit_type
    FROM fields
    WHERE sk_id_bureau IS NOT NULL AND sk_id_curr IS NOT NULL
      AND list_bool_and([regexp_full_match(x, '[+-]?[0-9]+') FOR x IN f[1:5]])
      AND list_bool_and([x IS NULL OR try_cast(x AS INT) IS NOT NULL FOR x IN f[3:5]])
      AND list_bool_and([
          x IS NULL OR regexp_full_match(x, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                       AND coalesce(isfinite(try_cast(x AS DOUBLE)), false)
          FOR x IN f[6:14]])
)
FROM records
