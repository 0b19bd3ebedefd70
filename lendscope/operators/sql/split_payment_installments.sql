SELECT i.prev_loan_id, i.installment_number, i.installment_version, min(i.application_id) AS application_id,
       CAST(count(*) AS BIGINT) AS records,
       CAST(count(*) FILTER (WHERE i.days_paid IS NOT NULL) AS BIGINT) AS paid_records,
       max(i.amount_due) AS amount_due_max,
       CAST(sum(i.amount_paid) AS DECIMAL(38, 9)) AS total_amount_paid,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM stg_installments s
            WHERE s.prev_loan_id IS NOT DISTINCT FROM i.prev_loan_id AND s.installment_number IS NOT DISTINCT FROM i.installment_number
              AND s.installment_version IS NOT DISTINCT FROM i.installment_version)) AS BIGINT) AS exact_copies
FROM stg_installments i
GROUP BY i.prev_loan_id, i.installment_number, i.installment_version
HAVING count(*) > 1
