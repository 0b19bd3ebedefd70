SELECT measure,
       min(value) AS min_value,
       min(late_payment_band) FILTER (WHERE value = lo) AS min_band,
       max(value) AS max_value,
       min(late_payment_band) FILTER (WHERE value = hi) AS max_band,
       CASE WHEN min(value) > 0 THEN max(value) / min(value) END AS spread_ratio
FROM (
    SELECT *, min(value) OVER (PARTITION BY measure) AS lo, max(value) OVER (PARTITION BY measure) AS hi
    FROM (
        SELECT late_payment_band, 'avg_prior_credits' AS measure, 1 AS pos, CAST(avg_prior_credits AS DOUBLE) AS value FROM credit_history_risk
        UNION ALL
        SELECT late_payment_band, 'avg_external_debt', 2, CAST(avg_external_debt AS DOUBLE) FROM credit_history_risk
    )
)
GROUP BY measure, pos
ORDER BY pos
