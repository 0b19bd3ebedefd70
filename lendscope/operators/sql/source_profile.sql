SELECT
    CAST(count(*) AS BIGINT) AS applications,
    CAST(count(*) FILTER (WHERE TARGET = 1) AS BIGINT) AS defaults,
    round(CAST(count(*) FILTER (WHERE TARGET = 1) AS DOUBLE) / count(*), 4) AS default_rate,
    CAST(count(*) FILTER (WHERE DAYS_EMPLOYED = 365243) AS BIGINT) AS sentinel_rows,
    round(CAST(count(*) FILTER (WHERE DAYS_EMPLOYED = 365243) AS DOUBLE) / count(*), 4) AS sentinel_share,
    CAST(count(*) FILTER (WHERE CODE_GENDER = 'XNA') AS BIGINT) AS xna_gender_rows,
    CAST((SELECT count(*) FROM bureau b WHERE b.SK_ID_CURR IS NULL
          OR NOT EXISTS (SELECT 1 FROM application_train a WHERE a.SK_ID_CURR = b.SK_ID_CURR)) AS BIGINT) AS orphan_bureau_rows,
    CAST((SELECT count(*) FROM installments_payments p WHERE p.SK_ID_CURR IS NULL
          OR NOT EXISTS (SELECT 1 FROM application_train a WHERE a.SK_ID_CURR = p.SK_ID_CURR)) AS BIGINT) AS orphan_payment_rows
FROM application_train
