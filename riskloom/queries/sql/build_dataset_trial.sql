WITH applicants AS (
    SELECT * FROM ((FROM train_main ORDER BY sk_id_curr LIMIT 200)
                   UNION ALL BY NAME (FROM test_main ORDER BY sk_id_curr LIMIT 200))
    WHERE code_gender IS DISTINCT FROM 'XNA'
),
incomes AS (SELECT name_education_type, median(amt_income_total) AS income FROM applicants GROUP BY 1),
types AS (SELECT credit_type, avg(amt_annuity) AS mean FROM credit_history GROUP BY 1),
annuities AS (SELECT sk_id_curr, avg(mean) AS annuity FROM credit_history JOIN types USING (credit_type) GROUP BY 1)
SELECT sk_id_curr, if(target IS NULL, 'test', 'train') AS split, income::FLOAT AS education_income,
       annuity::FLOAT AS type_annuity, statements::FLOAT AS pos_rows
FROM applicants
LEFT JOIN incomes USING (name_education_type)
LEFT JOIN annuities USING (sk_id_curr)
LEFT JOIN (SELECT sk_id_curr, count(*) AS statements FROM pos_balance GROUP BY 1) USING (sk_id_curr)
