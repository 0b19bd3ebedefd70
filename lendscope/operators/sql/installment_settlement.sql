, records AS (SELECT DISTINCT * FROM stg_installments),
payments AS (
    SELECT a.prev_loan_id, a.application_id, a.installment_number, a.installment_version, a.days_paid,
           (SELECT sum(b.amount_paid) FROM records b
            WHERE b.prev_loan_id = a.prev_loan_id AND b.application_id = a.application_id
              AND b.installment_number = a.installment_number AND b.installment_version = a.installment_version
              AND b.days_paid <= a.days_paid) AS paid_by_then
    FROM records a WHERE a.days_paid IS NOT NULL AND a.amount_paid IS NOT NULL
),
installments AS (
    SELECT prev_loan_id, application_id, installment_number, installment_version, min(days_due) AS days_due,
           max(amount_due) AS amount_due, CAST(coalesce(sum(amount_paid), 0) AS DECIMAL(38, 9)) AS total_paid
    FROM records GROUP BY ALL
)
SELECT i.prev_loan_id, i.application_id, i.installment_number, i.installment_version, i.days_due, i.amount_due, i.total_paid,
       CAST(CASE WHEN i.amount_due > i.total_paid THEN i.amount_due - i.total_paid ELSE 0 END AS DECIMAL(38, 9)) AS outstanding,
       min(p.days_paid) AS settled_day, min(p.days_paid) - i.days_due AS days_to_settle
FROM installments i LEFT JOIN payments p
  ON p.prev_loan_id = i.prev_loan_id AND p.application_id = i.application_id AND p.installment_number = i.installment_number
 AND p.installment_version = i.installment_version AND p.paid_by_then >= i.amount_due
GROUP BY i.prev_loan_id, i.application_id, i.installment_number, i.installment_version, i.days_due, i.amount_due, i.total_paid
