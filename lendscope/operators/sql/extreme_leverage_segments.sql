SELECT * FROM (
    (SELECT 'highest' AS extreme, contract_type, income_band, loans, avg_credit_to_income, default_rate_pct
     FROM portfolio_exposure WHERE avg_credit_to_income IS NOT NULL
     ORDER BY avg_credit_to_income DESC, loans DESC, contract_type NULLS LAST, income_band NULLS LAST LIMIT 1)
    UNION ALL
    (SELECT 'lowest', contract_type, income_band, loans, avg_credit_to_income, default_rate_pct
     FROM portfolio_exposure WHERE avg_credit_to_income IS NOT NULL
     ORDER BY avg_credit_to_income ASC, loans DESC, contract_type NULLS LAST, income_band NULLS LAST LIMIT 1)
) ORDER BY extreme
