SELECT * FROM fct_bureau_credits
