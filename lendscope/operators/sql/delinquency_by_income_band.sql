SELECT d.income_band, i.delinquency_bucket, CAST(count(*) AS BIGINT) AS records,
       round(CAST(count(*) AS DOUBLE) * 100.0 / sum(count(*)) OVER (PARTITION BY d.income_band), 2) AS band_share_pct
FROM fct_installments i JOIN dim_applicants d USING (application_id)
GROUP BY d.income_band, i.delinquency_bucket
ORDER BY d.income_band NULLS LAST, CASE i.delinquency_bucket WHEN 'No payment recorded' THEN 1 WHEN 'On time / Early' THEN 2
    WHEN '1-30 DPD' THEN 3 WHEN '31-60 DPD' THEN 4 WHEN '61-90 DPD' THEN 5 ELSE 6 END
