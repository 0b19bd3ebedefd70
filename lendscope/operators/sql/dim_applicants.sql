SELECT * FROM dim_applicants
