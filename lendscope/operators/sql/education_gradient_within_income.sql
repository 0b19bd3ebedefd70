SELECT income_band, education, education_rank, applications, default_rate_pct,
       default_rate_pct - lag(default_rate_pct) OVER (PARTITION BY income_band ORDER BY education_rank) AS change_pct,
       default_rate_pct - lag(default_rate_pct) OVER (PARTITION BY income_band ORDER BY education_rank) > 0 AS is_reversal
FROM (
    SELECT *, CAST(CASE education WHEN 'Lower secondary' THEN 1 WHEN 'Secondary' THEN 2 WHEN 'Incomplete higher' THEN 3
                  WHEN 'Higher education' THEN 4 WHEN 'Academic degree' THEN 5 END AS BIGINT) AS education_rank
    FROM default_by_segment
)
WHERE education_rank IS NOT NULL
ORDER BY income_band, education_rank
