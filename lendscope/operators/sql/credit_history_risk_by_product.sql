SELECT p.contract_type, p.late_payment_band, CAST(count(*) AS BIGINT) AS applicants, CAST(sum(p.is_default) AS BIGINT) AS defaults,
       round(CAST(sum(p.is_default) AS DOUBLE) / count(*) * 100, 2) AS default_rate_pct,
       CAST((2 * sum(p.prior_credit_count) * 10 + count(*)) // (2 * count(*)) AS DOUBLE) / 10 AS avg_prior_credits
FROM (SELECT b.*, f.contract_type FROM banded_profile b JOIN fct_applications f USING (application_id)) p
GROUP BY p.contract_type, p.late_payment_band
ORDER BY p.contract_type NULLS LAST,
    CASE p.late_payment_band WHEN 'No late payments' THEN 1 WHEN 'Up to 10% late' THEN 2 WHEN '10-25% late' THEN 3 ELSE 4 END
