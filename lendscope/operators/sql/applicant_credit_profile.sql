SELECT * FROM applicant_credit_profile
