SELECT d.income_band, d.education, CAST(count(*) AS BIGINT) AS applicants,
       CAST(count(*) FILTER (WHERE p.has_paid_history) AS BIGINT) AS with_history,
       CAST((2 * sum(CAST(round(p.late_payment_rate * 10000) AS BIGINT)) + count(*)) // (2 * count(*)) AS DOUBLE) / 10000
           AS avg_late_payment_rate
FROM profile_flagged p JOIN dim_applicants d USING (application_id)
GROUP BY d.income_band, d.education
ORDER BY d.income_band NULLS LAST, d.education NULLS LAST
