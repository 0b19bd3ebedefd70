SELECT credit_type, credits, active_credits, total_credit_debt, total_credit_overdue,
       CASE WHEN total_credit_debt > 0 THEN round(CAST(total_credit_overdue AS DOUBLE) * 100.0 / CAST(total_credit_debt AS DOUBLE), 2) END
           AS overdue_share_pct
FROM (
    SELECT credit_type, CAST(count(*) AS BIGINT) AS credits,
        CAST(count(*) FILTER (WHERE credit_status = 'Active') AS BIGINT) AS active_credits,
        CAST(sum(coalesce(credit_debt, 0)) AS DECIMAL(38, 9)) AS total_credit_debt,
        CAST(sum(coalesce(credit_overdue, 0)) AS DECIMAL(38, 9)) AS total_credit_overdue
    FROM fct_bureau_credits GROUP BY credit_type
)
ORDER BY credit_type NULLS LAST
