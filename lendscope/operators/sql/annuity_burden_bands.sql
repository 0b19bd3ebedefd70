SELECT annuity_band, CAST(count(*) AS BIGINT) AS applications, CAST(sum(is_default) AS BIGINT) AS defaults,
       round(CAST(sum(is_default) AS DOUBLE) / count(*) * 100, 2) AS default_rate_pct
FROM (
    SELECT is_default,
        CASE WHEN annuity_to_income_ratio IS NULL THEN 'Unknown' WHEN annuity_to_income_ratio <= 0.10 THEN 'Up to 10%'
             WHEN annuity_to_income_ratio <= 0.20 THEN '10-20%' WHEN annuity_to_income_ratio <= 0.30 THEN '20-30%'
             ELSE 'Over 30%' END AS annuity_band
    FROM fct_applications
)
GROUP BY annuity_band
