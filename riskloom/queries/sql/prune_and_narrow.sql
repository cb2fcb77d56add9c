SELECT sk_id_curr, target, if(target IS NULL, 'test', 'train') AS split,
       amt_income_total::FLOAT AS application_amt_income_total, amt_credit::FLOAT AS application_amt_credit,
       amt_annuity::FLOAT AS application_amt_annuity, ext_source_1::FLOAT AS application_ext_source_1,
       ext_source_2::FLOAT AS application_ext_source_2, ext_source_3::FLOAT AS application_ext_source_3
FROM (FROM train_main UNION ALL BY NAME FROM test_main)
