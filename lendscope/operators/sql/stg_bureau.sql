SELECT * FROM stg_bureau
