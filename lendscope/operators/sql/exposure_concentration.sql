SELECT contract_type, loans,
    CAST(sign(e) * ((2 * abs(e) + 1000000000) // 2000000000) AS DECIMAL(38, 9)) AS total_exposure,
    CASE WHEN book <> 0 THEN round(CAST(e AS DOUBLE) * 100.0 / CAST(book AS DOUBLE), 2) END AS exposure_share_pct,
    round(CAST(d AS DOUBLE) / loans * 100, 2) AS default_rate_pct
FROM (
    SELECT *, sum(e) OVER () AS book FROM (
        SELECT contract_type, CAST(count(*) AS BIGINT) AS loans,
               sum(CAST(credit_amount * 1000000000 AS HUGEINT)) AS e, sum(is_default) AS d
        FROM fct_applications GROUP BY contract_type
    )
)
ORDER BY total_exposure DESC, contract_type
