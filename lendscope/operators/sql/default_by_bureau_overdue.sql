SELECT status, CAST(count(*) AS BIGINT) AS applicants, CAST(sum(is_default) AS BIGINT) AS defaults,
       round(CAST(sum(is_default) AS DOUBLE) / count(*) * 100, 2) AS default_rate_pct
FROM (
    SELECT f.is_default,
        CASE WHEN b.application_id IS NULL THEN 'No bureau record' WHEN b.max_days_overdue > 0 THEN 'Overdue elsewhere'
             ELSE 'Not overdue' END AS status
    FROM fct_applications f LEFT JOIN bureau_rollup b USING (application_id)
)
GROUP BY status
ORDER BY status
