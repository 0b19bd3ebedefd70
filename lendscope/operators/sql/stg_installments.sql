SELECT * FROM stg_installments
