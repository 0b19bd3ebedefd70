SELECT * FROM fct_applications
