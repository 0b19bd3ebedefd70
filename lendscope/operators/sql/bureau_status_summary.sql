SELECT credit_status, CAST(count(*) AS BIGINT) AS credits, CAST(count(DISTINCT application_id) AS BIGINT) AS applicants,
       CAST(sum(credit_sum) AS DECIMAL(38, 9)) AS total_credit_sum,
       CAST(sum(coalesce(credit_debt, 0)) AS DECIMAL(38, 9)) AS total_credit_debt,
       CAST(sum(coalesce(credit_overdue, 0)) AS DECIMAL(38, 9)) AS total_credit_overdue
FROM fct_bureau_credits
GROUP BY credit_status
ORDER BY credit_status NULLS LAST
