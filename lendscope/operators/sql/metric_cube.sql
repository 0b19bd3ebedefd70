, payment_counts AS (
    SELECT application_id, count(days_late) AS paid_records,
           count(*) FILTER (delinquency_bucket = '1-30 DPD') AS d1, count(*) FILTER (delinquency_bucket = '31-60 DPD') AS d2,
           count(*) FILTER (delinquency_bucket = '61-90 DPD') AS d3, count(*) FILTER (delinquency_bucket = '90+ DPD') AS d4
    FROM fct_installments GROUP BY application_id
),
members AS (
    SELECT a.contract_type, a.income_band, a.education, a.age_band, b.late_payment_band, a.is_default, a.credit_amount,
           CAST(a.credit_to_income_ratio * 1000 AS HUGEINT) AS ratio, c.*
    FROM applicants a JOIN banded_profile b USING (application_id) LEFT JOIN payment_counts c USING (application_id)
)
SELECT concat_ws('+', CASE WHEN grouping(contract_type) = 0 THEN 'contract_type' END, CASE WHEN grouping(income_band) = 0 THEN 'income_band' END,
                 CASE WHEN grouping(education) = 0 THEN 'education' END, CASE WHEN grouping(age_band) = 0 THEN 'age_band' END,
                 CASE WHEN grouping(late_payment_band) = 0 THEN 'late_payment_band' END) AS grouped_by,
       contract_type, income_band, education, age_band, late_payment_band,
       count(*) AS applications, CAST(sum(is_default) AS BIGINT) AS defaults,
       round(CAST(sum(is_default) AS DOUBLE) / count(*), 4) AS default_rate,
       CAST(round(sum(credit_amount), 0) AS DECIMAL(38, 9)) AS total_exposure,
       CAST(CAST(sign(sum(ratio)) * ((2 * abs(sum(ratio)) + count(ratio)) // (2 * count(ratio))) AS DECIMAL(38, 0)) * 0.001 AS DECIMAL(38, 9))
           AS avg_credit_to_income,
       CAST(coalesce(sum(paid_records), 0) AS BIGINT) AS paid_records,
       CAST(coalesce(sum(d1), 0) AS BIGINT) AS dpd_1_30, CAST(coalesce(sum(d2), 0) AS BIGINT) AS dpd_31_60,
       CAST(coalesce(sum(d3), 0) AS BIGINT) AS dpd_61_90, CAST(coalesce(sum(d4), 0) AS BIGINT) AS dpd_over_90,
       round(CAST(sum(d1 + d2 + d3 + d4) AS DOUBLE) / nullif(sum(paid_records), 0), 4) AS late_payment_rate
FROM members
GROUP BY CUBE (contract_type, income_band, education, age_band, late_payment_band)
HAVING count(*) > 0
