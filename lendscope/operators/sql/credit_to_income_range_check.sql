SELECT application_id, credit_amount, income_total, credit_to_income_ratio
FROM fct_applications
WHERE credit_to_income_ratio IS NOT NULL AND credit_to_income_ratio < 0
