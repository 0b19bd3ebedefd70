SELECT * FROM (
    (SELECT 'highest' AS extreme, income_band, education, applications, default_rate_pct FROM default_by_segment
     ORDER BY default_rate_pct DESC, applications DESC, income_band NULLS LAST, education NULLS LAST LIMIT 1)
    UNION ALL
    (SELECT 'lowest', income_band, education, applications, default_rate_pct FROM default_by_segment
     ORDER BY default_rate_pct ASC, applications DESC, income_band NULLS LAST, education NULLS LAST LIMIT 1)
) ORDER BY extreme
