SELECT earlier_bucket, CAST(count(*) AS BIGINT) AS applicants,
       CAST(count(*) FILTER (later < earlier) AS BIGINT) AS improved,
       CAST(count(*) FILTER (later = earlier) AS BIGINT) AS unchanged,
       CAST(count(*) FILTER (later > earlier) AS BIGINT) AS worsened,
       round(100.0::DOUBLE * count(*) FILTER (later > earlier) / count(*), 2) AS worsened_pct
FROM (
    SELECT earlier, later, unnest(['All', ['On time / Early', '1-30 DPD', '31-60 DPD', '61-90 DPD', '90+ DPD'][earlier]]) AS earlier_bucket
    FROM (
        SELECT application_id,
            max(severity) FILTER (place <= loans // 2) AS earlier, max(severity) FILTER (place > loans // 2) AS later
        FROM (
            SELECT application_id, count(*) OVER (PARTITION BY application_id) AS loans,
                row_number() OVER (PARTITION BY application_id ORDER BY start, prev_loan_id) AS place,
                CASE WHEN worst <= 0 THEN 1 WHEN worst <= 30 THEN 2 WHEN worst <= 60 THEN 3 WHEN worst <= 90 THEN 4 ELSE 5 END AS severity
            FROM (
                SELECT application_id, prev_loan_id, min(days_due) AS start, max(days_late) AS worst
                FROM stg_installments
                WHERE days_late IS NOT NULL AND prev_loan_id IS NOT NULL
                    AND application_id IN (SELECT application_id FROM stg_applications)
                GROUP BY application_id, prev_loan_id
            )
        )
        GROUP BY application_id
        HAVING max(loans) >= 2
    )
)
GROUP BY earlier_bucket
