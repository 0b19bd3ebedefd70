SELECT late_payment_band, applicants, defaults, default_rate,
       CASE WHEN base <> 0 THEN default_rate / base END AS lift_vs_baseline,
       CASE WHEN port <> 0 THEN default_rate / port END AS lift_vs_portfolio
FROM (
    SELECT *,
        max(CASE WHEN late_payment_band = 'No late payments' THEN default_rate END) OVER () AS base,
        CAST(sum(defaults) OVER () AS DOUBLE) / sum(applicants) OVER () AS port
    FROM (
        SELECT late_payment_band, CAST(count(*) AS BIGINT) AS applicants, CAST(sum(is_default) AS BIGINT) AS defaults,
               CAST(sum(is_default) AS DOUBLE) / count(*) AS default_rate
        FROM banded_profile GROUP BY late_payment_band
    )
)
ORDER BY late_payment_band
