SELECT layer, applications, defaults,
    CASE WHEN defaults IS NOT NULL THEN round(CAST(defaults AS DOUBLE) / applications, 4) END AS default_rate,
    applications = (SELECT count(*) FROM application_train)
        AND (defaults IS NULL OR defaults = (SELECT sum(TARGET) FROM application_train)) AS matches
FROM (
    SELECT 1 AS pos, 'application_train' AS layer, CAST(count(*) AS BIGINT) AS applications, CAST(sum(TARGET) AS BIGINT) AS defaults FROM application_train
    UNION ALL SELECT 2, 'stg_applications', count(*), sum(is_default) FROM stg_applications
    UNION ALL SELECT 3, 'fct_applications', count(*), sum(is_default) FROM fct_applications
    UNION ALL SELECT 4, 'default_by_segment', sum(applications), sum(defaults) FROM default_by_segment
    UNION ALL SELECT 5, 'portfolio_exposure', sum(loans), NULL FROM portfolio_exposure
    UNION ALL SELECT 6, 'credit_history_risk', sum(applicants), sum(defaults) FROM credit_history_risk
)
ORDER BY pos
