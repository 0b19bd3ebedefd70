SELECT relation, grain, repeated_groups, repeated_groups = 0 AS passed FROM (
    SELECT 1 AS pos, 'default_by_segment' AS relation, 'income_band, education' AS grain,
        CAST((SELECT count(*) FROM (SELECT 1 FROM default_by_segment GROUP BY income_band, education HAVING count(*) > 1)) AS BIGINT) AS repeated_groups
    UNION ALL
    SELECT 2, 'portfolio_exposure', 'contract_type, income_band',
        CAST((SELECT count(*) FROM (SELECT 1 FROM portfolio_exposure GROUP BY contract_type, income_band HAVING count(*) > 1)) AS BIGINT)
    UNION ALL
    SELECT 3, 'credit_history_risk', 'late_payment_band',
        CAST((SELECT count(*) FROM (SELECT 1 FROM credit_history_risk GROUP BY late_payment_band HAVING count(*) > 1)) AS BIGINT)
)
ORDER BY pos
