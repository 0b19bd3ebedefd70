SELECT status, CAST(count(*) AS BIGINT) AS applications, CAST(sum(f.is_default) AS BIGINT) AS defaults,
       round(CAST(sum(f.is_default) AS DOUBLE) / count(*) * 100, 2) AS default_rate_pct,
       CAST(CAST(sign(sum(CAST(f.credit_to_income_ratio * 1000 AS HUGEINT)))
           * ((2 * abs(sum(CAST(f.credit_to_income_ratio * 1000 AS HUGEINT))) + 10 * count(f.credit_to_income_ratio))
              // (20 * count(f.credit_to_income_ratio))) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(38, 9)) AS avg_credit_to_income
FROM (
    SELECT CAST(SK_ID_CURR AS BIGINT) AS application_id,
        CASE WHEN DAYS_EMPLOYED = 365243 THEN 'Not employed' WHEN DAYS_EMPLOYED IS NULL THEN 'Unknown' ELSE 'Employed' END AS status
    FROM application_train
) r JOIN fct_applications f USING (application_id)
GROUP BY status
ORDER BY status
