WITH pieces AS (
    SELECT row_no, string_split(csv_line, ',')[10] AS numerator, string_split(csv_line, ',')[9] AS denominator
    FROM credit_csv_lines
),
numbers AS (
    SELECT *, [
        CASE WHEN regexp_full_match(piece, ' *([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?|(?i:nan)) *')
                  AND NOT isinf(try_cast(piece AS DOUBLE)) THEN try_cast(piece AS DOUBLE) END
        FOR piece IN [numerator, denominator]] AS x
    FROM pieces
)
SELECT row_no, numerator, denominator,
       CASE WHEN x[1] IS NULL OR x[2] IS NULL OR x[2] = 0 THEN 0
            WHEN isnan(x[1]) OR isnan(x[2]) THEN NULL ELSE x[1] / x[2] END AS quotient
FROM numbers
