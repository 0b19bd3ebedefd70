SELECT group_name, CAST(count(*) AS BIGINT) AS applicants, CAST(sum(is_default) AS BIGINT) AS defaults,
       round(CAST(sum(is_default) AS DOUBLE) / count(*) * 100, 2) AS default_rate_pct
FROM (
    SELECT *, CASE WHEN has_paid_history THEN 'Paid, never late' ELSE 'No paid payment record' END AS group_name
    FROM profile_flagged WHERE late_payment_rate = 0
)
GROUP BY group_name
ORDER BY group_name
