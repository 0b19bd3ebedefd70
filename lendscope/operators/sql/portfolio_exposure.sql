SELECT * FROM portfolio_exposure ORDER BY total_exposure DESC, contract_type, income_band
