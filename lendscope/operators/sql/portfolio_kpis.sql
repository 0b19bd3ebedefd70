SELECT
    CAST(count(*) AS BIGINT) AS total_applications,
    CAST(sum(is_default) AS BIGINT) AS total_defaults,
    round(CAST(sum(is_default) AS DOUBLE) / count(*), 4) AS default_rate,
    CAST(sign(sum(CAST(credit_amount * 1000000000 AS HUGEINT)))
        * ((2 * abs(sum(CAST(credit_amount * 1000000000 AS HUGEINT))) + 1000000000) // 2000000000)
        AS DECIMAL(38, 9)) AS total_exposure,
    CAST(CAST(sign(sum(CAST(credit_to_income_ratio * 1000 AS HUGEINT)))
        * ((2 * abs(sum(CAST(credit_to_income_ratio * 1000 AS HUGEINT))) + count(credit_to_income_ratio))
           // (2 * count(credit_to_income_ratio))) AS DECIMAL(38, 0)) * 0.001 AS DECIMAL(38, 9)) AS avg_credit_to_income
FROM fct_applications
