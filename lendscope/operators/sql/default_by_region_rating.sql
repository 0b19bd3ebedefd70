SELECT region_rating, CAST(count(*) AS BIGINT) AS applications, CAST(sum(is_default) AS BIGINT) AS defaults,
       round(CAST(sum(is_default) AS DOUBLE) / count(*) * 100, 2) AS default_rate_pct,
       CAST(sign(sum(CAST(credit_amount * 1000000000 AS HUGEINT)))
           * ((2 * abs(sum(CAST(credit_amount * 1000000000 AS HUGEINT))) + 1000000000) // 2000000000)
           AS DECIMAL(38, 9)) AS total_exposure
FROM fct_applications
GROUP BY region_rating
ORDER BY region_rating NULLS LAST
