, rated AS (SELECT p.late_payment_rate, f.is_default, f.credit_amount FROM applicant_credit_profile p JOIN fct_applications f USING (application_id)),
cutoffs AS (SELECT DISTINCT late_payment_rate AS cutoff FROM rated)
SELECT cutoff,
       count(*) FILTER (late_payment_rate <= cutoff) AS approved,
       count(*) FILTER (late_payment_rate > cutoff) AS declined,
       CAST(coalesce(sum(credit_amount) FILTER (late_payment_rate <= cutoff), 0) AS DECIMAL(38, 9)) AS approved_exposure,
       CAST(sum(is_default) FILTER (late_payment_rate <= cutoff) AS BIGINT) AS approved_defaults,
       CAST(coalesce(sum(is_default) FILTER (late_payment_rate > cutoff), 0) AS BIGINT) AS declined_defaults,
       avg(is_default) FILTER (late_payment_rate <= cutoff) AS approved_default_rate,
       avg(is_default) FILTER (late_payment_rate > cutoff) AS declined_default_rate,
       coalesce(sum(is_default) FILTER (late_payment_rate > cutoff), 0) / nullif(sum(is_default), 0) AS defaults_avoided_share
FROM cutoffs CROSS JOIN rated
GROUP BY cutoff
