-- The credit model's relations over the raw tables, as DuckDB common table
-- expressions. Decimal quotients and means are rounded with scaled integer
-- arithmetic, because DuckDB divides decimals in floating point; every
-- rounding goes half away from zero.
stg_applications AS (
    SELECT
        CAST(SK_ID_CURR AS BIGINT) AS application_id,
        CAST(TARGET AS BIGINT) AS is_default,
        NAME_CONTRACT_TYPE AS contract_type,
        CASE WHEN CODE_GENDER = 'XNA' THEN 'Unknown' ELSE CODE_GENDER END AS gender,
        upper(CAST(FLAG_OWN_CAR AS VARCHAR)) IN ('Y', 'TRUE') AS owns_car,
        upper(CAST(FLAG_OWN_REALTY AS VARCHAR)) IN ('Y', 'TRUE') AS owns_realty,
        CAST(CNT_CHILDREN AS BIGINT) AS children_count,
        TRY_CAST(AMT_INCOME_TOTAL AS DECIMAL(24, 9)) AS income_total,
        TRY_CAST(AMT_CREDIT AS DECIMAL(24, 9)) AS credit_amount,
        TRY_CAST(AMT_ANNUITY AS DECIMAL(24, 9)) AS annuity_amount,
        TRY_CAST(AMT_GOODS_PRICE AS DECIMAL(24, 9)) AS goods_price,
        NAME_INCOME_TYPE AS income_type,
        NAME_EDUCATION_TYPE AS education,
        NAME_FAMILY_STATUS AS family_status,
        NAME_HOUSING_TYPE AS housing_type,
        OCCUPATION_TYPE AS occupation,
        CAST(floor(-CAST(DAYS_BIRTH AS DOUBLE) / 365.25) AS BIGINT) AS age_years,
        CASE WHEN DAYS_EMPLOYED = 365243 THEN NULL
             ELSE CAST(floor(-CAST(DAYS_EMPLOYED AS DOUBLE) / 365.25) AS BIGINT) END AS employment_years,
        CAST(REGION_RATING_CLIENT AS BIGINT) AS region_rating,
        TRY_CAST(EXT_SOURCE_2 AS DECIMAL(24, 9)) AS ext_score_2,
        TRY_CAST(EXT_SOURCE_3 AS DECIMAL(24, 9)) AS ext_score_3
    FROM application_train
),
stg_bureau AS (
    SELECT
        CAST(SK_ID_BUREAU AS BIGINT) AS bureau_credit_id,
        CAST(SK_ID_CURR AS BIGINT) AS application_id,
        CREDIT_ACTIVE AS credit_status,
        CREDIT_TYPE AS credit_type,
        CAST(DAYS_CREDIT AS BIGINT) AS days_since_credit_opened,
        CAST(CREDIT_DAY_OVERDUE AS BIGINT) AS days_overdue,
        TRY_CAST(AMT_CREDIT_SUM AS DECIMAL(24, 9)) AS credit_sum,
        TRY_CAST(AMT_CREDIT_SUM_DEBT AS DECIMAL(24, 9)) AS credit_debt,
        TRY_CAST(AMT_CREDIT_SUM_OVERDUE AS DECIMAL(24, 9)) AS credit_overdue
    FROM bureau
),
stg_installments_typed AS (
    SELECT
        CAST(SK_ID_PREV AS BIGINT) AS prev_loan_id,
        CAST(SK_ID_CURR AS BIGINT) AS application_id,
        TRY_CAST(round(NUM_INSTALMENT_NUMBER) AS BIGINT) AS installment_number,
        TRY_CAST(round(NUM_INSTALMENT_VERSION) AS BIGINT) AS installment_version,
        TRY_CAST(round(DAYS_INSTALMENT) AS BIGINT) AS days_due,
        TRY_CAST(round(DAYS_ENTRY_PAYMENT) AS BIGINT) AS days_paid,
        TRY_CAST(AMT_INSTALMENT AS DECIMAL(24, 9)) AS amount_due,
        TRY_CAST(AMT_PAYMENT AS DECIMAL(24, 9)) AS amount_paid
    FROM installments_payments
),
stg_installments AS (
    SELECT *,
        days_paid - days_due AS days_late,
        CAST(amount_due - amount_paid AS DECIMAL(24, 9)) AS payment_shortfall
    FROM stg_installments_typed
),
app_ratios AS (
    SELECT *,
        CAST(credit_amount * 1000000000 AS HUGEINT) AS c_scaled,
        CAST(annuity_amount * 1000000000 AS HUGEINT) AS a_scaled,
        CAST(income_total * 1000000000 AS HUGEINT) AS i_scaled
    FROM stg_applications
),
app_ratios9 AS (
    SELECT *,
        CASE WHEN i_scaled <> 0 THEN sign(c_scaled) * sign(i_scaled)
            * ((2 * abs(c_scaled) * 1000000000 + abs(i_scaled)) // (2 * abs(i_scaled))) END AS cti9,
        CASE WHEN i_scaled <> 0 THEN sign(a_scaled) * sign(i_scaled)
            * ((2 * abs(a_scaled) * 1000000000 + abs(i_scaled)) // (2 * abs(i_scaled))) END AS ati9
    FROM app_ratios
),
fct_applications AS (
    SELECT
        application_id, is_default, contract_type, region_rating, credit_amount, income_total,
        annuity_amount, goods_price,
        CAST(CAST(sign(cti9) * ((2 * abs(cti9) + 1000000) // 2000000) AS DECIMAL(24, 0)) * 0.001 AS DECIMAL(24, 9))
            AS credit_to_income_ratio,
        CAST(CAST(sign(ati9) * ((2 * abs(ati9) + 100000) // 200000) AS DECIMAL(24, 0)) * 0.0001 AS DECIMAL(24, 9))
            AS annuity_to_income_ratio,
        ext_score_2, ext_score_3
    FROM app_ratios9
),
dim_applicants AS (
    SELECT
        application_id, gender, education, family_status, housing_type, income_type, occupation,
        owns_car, owns_realty, children_count, age_years,
        CASE WHEN age_years < 25 THEN 'Under 25' WHEN age_years < 35 THEN '25-34'
             WHEN age_years < 45 THEN '35-44' WHEN age_years < 55 THEN '45-54'
             WHEN age_years < 65 THEN '55-64' ELSE '65+' END AS age_band,
        employment_years,
        CASE WHEN income_total < 100000 THEN 'Low (<100k)' WHEN income_total < 200000 THEN 'Mid (100-200k)'
             WHEN income_total < 350000 THEN 'High (200-350k)' ELSE 'Very High (350k+)' END AS income_band
    FROM stg_applications
),
fct_bureau_credits AS (
    SELECT b.bureau_credit_id, b.application_id, b.credit_status, b.credit_type,
           b.days_since_credit_opened, b.credit_sum, b.credit_debt, b.credit_overdue
    FROM stg_bureau b JOIN stg_applications a ON b.application_id = a.application_id
),
scoped_installments AS (
    SELECT i.* FROM stg_installments i JOIN stg_applications a ON i.application_id = a.application_id
),
fct_installments AS (
    SELECT
        md5(concat_ws('-', coalesce(CAST(prev_loan_id AS VARCHAR), '\N'), coalesce(CAST(installment_number AS VARCHAR), '\N'),
            coalesce(CAST(installment_version AS VARCHAR), '\N'), coalesce(CAST(days_due AS VARCHAR), '\N'),
            coalesce(CAST(days_paid AS VARCHAR), '\N'),
            coalesce(regexp_replace(CAST(amount_paid AS VARCHAR), '\.?0+$', ''), '\N'))) AS installment_key,
        application_id, prev_loan_id, installment_number, amount_due, amount_paid, payment_shortfall, days_late,
        days_late > 0 AS is_late,
        CASE WHEN days_late IS NULL THEN 'No payment recorded' WHEN days_late <= 0 THEN 'On time / Early'
             WHEN days_late <= 30 THEN '1-30 DPD' WHEN days_late <= 60 THEN '31-60 DPD'
             WHEN days_late <= 90 THEN '61-90 DPD' ELSE '90+ DPD' END AS delinquency_bucket
    FROM scoped_installments
),
bureau_rollup AS (
    SELECT
        application_id,
        CAST(count(*) AS BIGINT) AS prior_credit_count,
        CAST(count(*) FILTER (WHERE credit_status = 'Active') AS BIGINT) AS active_credit_count,
        CAST(count(*) FILTER (WHERE credit_status = 'Bad debt') AS BIGINT) AS bad_debt_count,
        CAST(sum(credit_sum) AS DECIMAL(38, 9)) AS total_credit_sum,
        CAST(sum(coalesce(credit_debt, 0)) AS DECIMAL(38, 9)) AS total_credit_debt,
        CAST(sum(coalesce(credit_overdue, 0)) AS DECIMAL(38, 9)) AS total_credit_overdue,
        max(days_overdue) AS max_days_overdue
    FROM stg_bureau
    GROUP BY application_id
),
installment_sums AS (
    SELECT
        application_id,
        CAST(count(*) AS BIGINT) AS installment_count,
        CAST(count(*) FILTER (WHERE days_late > 0) AS BIGINT) AS late_payment_count,
        sum(days_late) FILTER (WHERE days_late > 0) AS late_days_total,
        CAST(sum(CASE WHEN payment_shortfall > 0 THEN payment_shortfall ELSE 0 END) AS DECIMAL(38, 9)) AS total_shortfall
    FROM stg_installments
    WHERE days_paid IS NOT NULL
    GROUP BY application_id
),
installment_rollup AS (
    SELECT
        application_id, installment_count, late_payment_count,
        round(CAST(late_payment_count AS DOUBLE) / installment_count, 4) AS late_payment_rate,
        CASE WHEN late_payment_count > 0 THEN
            CAST((2 * late_days_total * 10 + late_payment_count) // (2 * late_payment_count) AS DOUBLE) / 10 END
            AS avg_days_late_when_late,
        total_shortfall
    FROM installment_sums
),
profile_flagged AS (
    SELECT
        f.application_id, f.is_default,
        CAST(coalesce(b.prior_credit_count, 0) AS BIGINT) AS prior_credit_count,
        CAST(coalesce(b.total_credit_debt, 0) AS DECIMAL(38, 9)) AS external_debt,
        CAST(coalesce(i.late_payment_rate, 0) AS DOUBLE) AS late_payment_rate,
        i.application_id IS NOT NULL AS has_paid_history
    FROM fct_applications f
    LEFT JOIN bureau_rollup b ON f.application_id = b.application_id
    LEFT JOIN installment_rollup i ON f.application_id = i.application_id
),
applicant_credit_profile AS (
    SELECT application_id, is_default, prior_credit_count, external_debt, late_payment_rate FROM profile_flagged
),
banded_profile AS (
    SELECT *,
        CASE WHEN late_payment_rate = 0 THEN 'No late payments' WHEN late_payment_rate <= 0.10 THEN 'Up to 10% late'
             WHEN late_payment_rate <= 0.25 THEN '10-25% late' ELSE 'Over 25% late' END AS late_payment_band
    FROM profile_flagged
),
credit_history_risk AS (
    SELECT
        late_payment_band,
        CAST(count(*) AS BIGINT) AS applicants,
        CAST((2 * sum(prior_credit_count) * 10 + count(*)) // (2 * count(*)) AS DOUBLE) / 10 AS avg_prior_credits,
        CAST(sign(sum(CAST(external_debt * 1000000000 AS HUGEINT)))
            * ((2 * abs(sum(CAST(external_debt * 1000000000 AS HUGEINT))) + count(*) * 1000000000)
               // (2 * count(*) * 1000000000)) AS DECIMAL(38, 9)) AS avg_external_debt,
        CAST(sum(is_default) AS BIGINT) AS defaults,
        round(CAST(sum(is_default) AS DOUBLE) / count(*) * 100, 2) AS default_rate_pct
    FROM banded_profile
    GROUP BY late_payment_band
),
applicants AS (
    SELECT f.*, d.gender, d.education, d.family_status, d.housing_type, d.income_type, d.occupation,
           d.owns_car, d.owns_realty, d.children_count, d.age_years, d.age_band, d.employment_years, d.income_band
    FROM fct_applications f JOIN dim_applicants d ON f.application_id = d.application_id
),
default_by_segment AS (
    SELECT income_band, education, CAST(count(*) AS BIGINT) AS applications, CAST(sum(is_default) AS BIGINT) AS defaults,
           round(CAST(sum(is_default) AS DOUBLE) / count(*) * 100, 2) AS default_rate_pct
    FROM applicants
    GROUP BY income_band, education
),
portfolio_exposure AS (
    SELECT
        contract_type, income_band,
        CAST(count(*) AS BIGINT) AS loans,
        CAST(sign(sum(CAST(credit_amount * 1000000000 AS HUGEINT)))
            * ((2 * abs(sum(CAST(credit_amount * 1000000000 AS HUGEINT))) + 1000000000) // 2000000000)
            AS DECIMAL(38, 9)) AS total_exposure,
        CAST(sign(sum(CAST(credit_amount * 1000000000 AS HUGEINT)))
            * ((2 * abs(sum(CAST(credit_amount * 1000000000 AS HUGEINT))) + count(credit_amount) * 1000000000)
               // (2 * count(credit_amount) * 1000000000)) AS DECIMAL(38, 9)) AS avg_loan_size,
        CAST(CAST(sign(sum(CAST(credit_to_income_ratio * 1000 AS HUGEINT)))
            * ((2 * abs(sum(CAST(credit_to_income_ratio * 1000 AS HUGEINT))) + 10 * count(credit_to_income_ratio))
               // (20 * count(credit_to_income_ratio))) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(38, 9)) AS avg_credit_to_income,
        round(CAST(sum(is_default) AS DOUBLE) / count(*) * 100, 2) AS default_rate_pct
    FROM applicants
    GROUP BY contract_type, income_band
)
