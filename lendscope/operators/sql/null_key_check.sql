SELECT relation, column_name, null_rows, null_rows = 0 AS passed FROM (
    SELECT 1 AS pos, 'application_train' AS relation, 'SK_ID_CURR' AS column_name, CAST(count(*) FILTER (WHERE SK_ID_CURR IS NULL) AS BIGINT) AS null_rows FROM application_train
    UNION ALL SELECT 2, 'bureau', 'SK_ID_BUREAU', CAST(count(*) FILTER (WHERE SK_ID_BUREAU IS NULL) AS BIGINT) FROM bureau
    UNION ALL SELECT 3, 'stg_applications', 'application_id', CAST(count(*) FILTER (WHERE application_id IS NULL) AS BIGINT) FROM stg_applications
    UNION ALL SELECT 4, 'stg_applications', 'is_default', CAST(count(*) FILTER (WHERE is_default IS NULL) AS BIGINT) FROM stg_applications
    UNION ALL SELECT 5, 'stg_bureau', 'bureau_credit_id', CAST(count(*) FILTER (WHERE bureau_credit_id IS NULL) AS BIGINT) FROM stg_bureau
    UNION ALL SELECT 6, 'stg_bureau', 'application_id', CAST(count(*) FILTER (WHERE application_id IS NULL) AS BIGINT) FROM stg_bureau
    UNION ALL SELECT 7, 'stg_installments', 'application_id', CAST(count(*) FILTER (WHERE application_id IS NULL) AS BIGINT) FROM stg_installments
    UNION ALL SELECT 8, 'dim_applicants', 'application_id', CAST(count(*) FILTER (WHERE application_id IS NULL) AS BIGINT) FROM dim_applicants
    UNION ALL SELECT 9, 'dim_applicants', 'income_band', CAST(count(*) FILTER (WHERE income_band IS NULL) AS BIGINT) FROM dim_applicants
    UNION ALL SELECT 10, 'fct_applications', 'application_id', CAST(count(*) FILTER (WHERE application_id IS NULL) AS BIGINT) FROM fct_applications
    UNION ALL SELECT 11, 'fct_applications', 'is_default', CAST(count(*) FILTER (WHERE is_default IS NULL) AS BIGINT) FROM fct_applications
    UNION ALL SELECT 12, 'fct_bureau_credits', 'bureau_credit_id', CAST(count(*) FILTER (WHERE bureau_credit_id IS NULL) AS BIGINT) FROM fct_bureau_credits
    UNION ALL SELECT 13, 'fct_bureau_credits', 'application_id', CAST(count(*) FILTER (WHERE application_id IS NULL) AS BIGINT) FROM fct_bureau_credits
    UNION ALL SELECT 14, 'fct_installments', 'application_id', CAST(count(*) FILTER (WHERE application_id IS NULL) AS BIGINT) FROM fct_installments
    UNION ALL SELECT 15, 'credit_history_risk', 'late_payment_band', CAST(count(*) FILTER (WHERE late_payment_band IS NULL) AS BIGINT) FROM credit_history_risk
)
ORDER BY pos
