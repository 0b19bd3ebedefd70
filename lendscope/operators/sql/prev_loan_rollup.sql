SELECT prev_loan_id, application_id, CAST(count(*) AS BIGINT) AS records,
       CAST(count(DISTINCT (installment_number, installment_version)) AS BIGINT) AS installments,
       CAST(count(*) FILTER (WHERE days_paid IS NOT NULL) AS BIGINT) AS paid_records,
       CAST(count(*) FILTER (WHERE days_late > 0) AS BIGINT) AS late_records,
       CAST(sum(amount_due) AS DECIMAL(38, 9)) AS total_due,
       CAST(sum(amount_paid) AS DECIMAL(38, 9)) AS total_paid,
       CAST(sum(CASE WHEN payment_shortfall > 0 THEN payment_shortfall ELSE 0 END) AS DECIMAL(38, 9)) AS total_shortfall,
       max(days_late) AS max_days_late
FROM stg_installments
GROUP BY prev_loan_id, application_id
