SELECT relation, column_name, parent, orphan_rows, orphan_rows = 0 AS passed FROM (
    SELECT 1 AS pos, 'bureau' AS relation, 'SK_ID_CURR' AS column_name, 'application_train.SK_ID_CURR' AS parent,
        CAST(count(*) AS BIGINT) AS orphan_rows
    FROM bureau c WHERE c.SK_ID_CURR IS NOT NULL AND NOT EXISTS (SELECT 1 FROM application_train p WHERE p.SK_ID_CURR = c.SK_ID_CURR)
    UNION ALL
    SELECT 2, 'installments_payments', 'SK_ID_CURR', 'application_train.SK_ID_CURR', CAST(count(*) AS BIGINT)
    FROM installments_payments c WHERE c.SK_ID_CURR IS NOT NULL AND NOT EXISTS (SELECT 1 FROM application_train p WHERE p.SK_ID_CURR = c.SK_ID_CURR)
    UNION ALL
    SELECT 3, 'fct_applications', 'application_id', 'dim_applicants.application_id', CAST(count(*) AS BIGINT)
    FROM fct_applications c WHERE c.application_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_applicants p WHERE p.application_id = c.application_id)
    UNION ALL
    SELECT 4, 'fct_bureau_credits', 'application_id', 'dim_applicants.application_id', CAST(count(*) AS BIGINT)
    FROM fct_bureau_credits c WHERE c.application_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_applicants p WHERE p.application_id = c.application_id)
    UNION ALL
    SELECT 5, 'fct_installments', 'application_id', 'dim_applicants.application_id', CAST(count(*) AS BIGINT)
    FROM fct_installments c WHERE c.application_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_applicants p WHERE p.application_id = c.application_id)
)
ORDER BY pos
