SELECT worst_bucket, CAST(count(*) AS BIGINT) AS applicants, CAST(sum(is_default) AS BIGINT) AS defaults,
       round(CAST(sum(is_default) AS DOUBLE) / count(*) * 100, 2) AS default_rate_pct
FROM (
    SELECT f.application_id, f.is_default,
        CASE w.worst WHEN 1 THEN 'No payment recorded' WHEN 2 THEN 'On time / Early' WHEN 3 THEN '1-30 DPD'
            WHEN 4 THEN '31-60 DPD' WHEN 5 THEN '61-90 DPD' WHEN 6 THEN '90+ DPD' ELSE 'No installments' END AS worst_bucket,
        coalesce(w.worst, 0) AS worst
    FROM fct_applications f
    LEFT JOIN (
        SELECT application_id, max(CASE delinquency_bucket WHEN 'No payment recorded' THEN 1 WHEN 'On time / Early' THEN 2
            WHEN '1-30 DPD' THEN 3 WHEN '31-60 DPD' THEN 4 WHEN '61-90 DPD' THEN 5 ELSE 6 END) AS worst
        FROM fct_installments GROUP BY application_id
    ) w USING (application_id)
)
GROUP BY worst_bucket, worst
ORDER BY worst
