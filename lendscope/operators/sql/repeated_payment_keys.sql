SELECT prev_loan_id, installment_number, installment_version, days_due, days_paid, amount_paid,
       min(application_id) AS application_id, CAST(count(*) AS BIGINT) AS records
FROM scoped_installments
GROUP BY prev_loan_id, installment_number, installment_version, days_due, days_paid, amount_paid
HAVING count(*) > 1
