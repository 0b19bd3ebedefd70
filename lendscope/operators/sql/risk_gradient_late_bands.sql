SELECT late_payment_band, band_rank, default_rate_pct,
       default_rate_pct - lag(default_rate_pct) OVER (ORDER BY band_rank) AS change_pct,
       default_rate_pct - lag(default_rate_pct) OVER (ORDER BY band_rank) < 0 AS is_reversal
FROM (
    SELECT late_payment_band, default_rate_pct,
        CAST(CASE late_payment_band WHEN 'No late payments' THEN 1 WHEN 'Up to 10% late' THEN 2
             WHEN '10-25% late' THEN 3 WHEN 'Over 25% late' THEN 4 END AS BIGINT) AS band_rank
    FROM credit_history_risk
)
ORDER BY band_rank
