SELECT * FROM credit_history_risk ORDER BY default_rate_pct DESC, late_payment_band
