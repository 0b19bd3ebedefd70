SELECT income_band, CAST(count(*) AS BIGINT) AS applicants,
       CAST(round(avg(external_debt), 0) AS DECIMAL(38, 9)) AS avg_external_debt,
       CAST(round(avg(debt_to_income), 2) AS DECIMAL(38, 9)) AS avg_debt_to_income,
       CAST(sum(is_default) AS BIGINT) AS defaults,
       round(CAST(sum(is_default) AS DOUBLE) / count(*) * 100, 2) AS default_rate_pct
FROM (
    SELECT d.income_band, f.is_default, p.external_debt,
        round(CAST(p.external_debt AS DOUBLE) / nullif(CAST(f.income_total AS DOUBLE), 0), 3) AS debt_to_income
    FROM fct_applications f
    JOIN dim_applicants d USING (application_id)
    JOIN applicant_credit_profile p USING (application_id)
)
GROUP BY income_band
