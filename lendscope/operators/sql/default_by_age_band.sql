SELECT age_band, CAST(count(*) AS BIGINT) AS applications, CAST(sum(is_default) AS BIGINT) AS defaults,
       round(CAST(sum(is_default) AS DOUBLE) / count(*) * 100, 2) AS default_rate_pct
FROM applicants
GROUP BY age_band
ORDER BY default_rate_pct DESC, age_band
