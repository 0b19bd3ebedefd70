SELECT delinquency_bucket, CAST(count(*) AS BIGINT) AS records, CAST(count(DISTINCT application_id) AS BIGINT) AS applicants,
       round(CAST(count(*) AS DOUBLE) * 100.0 / sum(count(*)) OVER (), 2) AS share_pct
FROM fct_installments
GROUP BY delinquency_bucket
ORDER BY CASE delinquency_bucket WHEN 'No payment recorded' THEN 1 WHEN 'On time / Early' THEN 2 WHEN '1-30 DPD' THEN 3
    WHEN '31-60 DPD' THEN 4 WHEN '61-90 DPD' THEN 5 ELSE 6 END
