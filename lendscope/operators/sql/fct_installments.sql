SELECT * FROM fct_installments
