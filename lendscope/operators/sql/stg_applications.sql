SELECT * FROM stg_applications
