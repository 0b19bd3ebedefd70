SELECT relation, column_name, key_value, n_records FROM (
    SELECT 'application_train' AS relation, 'SK_ID_CURR' AS column_name, CAST(SK_ID_CURR AS BIGINT) AS key_value, CAST(count(*) AS BIGINT) AS n_records
    FROM application_train WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR HAVING count(*) > 1
    UNION ALL
    SELECT 'bureau', 'SK_ID_BUREAU', CAST(SK_ID_BUREAU AS BIGINT), CAST(count(*) AS BIGINT)
    FROM bureau WHERE SK_ID_BUREAU IS NOT NULL GROUP BY SK_ID_BUREAU HAVING count(*) > 1
    UNION ALL
    SELECT 'stg_applications', 'application_id', application_id, CAST(count(*) AS BIGINT)
    FROM stg_applications WHERE application_id IS NOT NULL GROUP BY application_id HAVING count(*) > 1
    UNION ALL
    SELECT 'stg_bureau', 'bureau_credit_id', bureau_credit_id, CAST(count(*) AS BIGINT)
    FROM stg_bureau WHERE bureau_credit_id IS NOT NULL GROUP BY bureau_credit_id HAVING count(*) > 1
    UNION ALL
    SELECT 'dim_applicants', 'application_id', application_id, CAST(count(*) AS BIGINT)
    FROM dim_applicants WHERE application_id IS NOT NULL GROUP BY application_id HAVING count(*) > 1
    UNION ALL
    SELECT 'fct_applications', 'application_id', application_id, CAST(count(*) AS BIGINT)
    FROM fct_applications WHERE application_id IS NOT NULL GROUP BY application_id HAVING count(*) > 1
    UNION ALL
    SELECT 'fct_bureau_credits', 'bureau_credit_id', bureau_credit_id, CAST(count(*) AS BIGINT)
    FROM fct_bureau_credits WHERE bureau_credit_id IS NOT NULL GROUP BY bureau_credit_id HAVING count(*) > 1
)
