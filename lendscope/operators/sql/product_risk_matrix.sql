SELECT income_band,
    CAST(count(*) FILTER (WHERE contract_type = 'Cash loans') AS BIGINT) AS cash_applications,
    round(CAST(sum(is_default) FILTER (WHERE contract_type = 'Cash loans') AS DOUBLE)
          / nullif(count(*) FILTER (WHERE contract_type = 'Cash loans'), 0) * 100, 2) AS cash_default_rate_pct,
    CAST(count(*) FILTER (WHERE contract_type = 'Revolving loans') AS BIGINT) AS revolving_applications,
    round(CAST(sum(is_default) FILTER (WHERE contract_type = 'Revolving loans') AS DOUBLE)
          / nullif(count(*) FILTER (WHERE contract_type = 'Revolving loans'), 0) * 100, 2) AS revolving_default_rate_pct
FROM applicants
GROUP BY income_band
ORDER BY income_band
