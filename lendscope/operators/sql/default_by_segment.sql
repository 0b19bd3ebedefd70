SELECT * FROM default_by_segment ORDER BY default_rate_pct DESC, income_band, education
