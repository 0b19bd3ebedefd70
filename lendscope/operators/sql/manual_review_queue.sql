SELECT application_id, late_payment_rate, prior_credit_count, external_debt
FROM applicant_credit_profile
WHERE late_payment_rate > 0.25
