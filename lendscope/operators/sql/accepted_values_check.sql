SELECT relation, column_name, bad_value, n_records FROM (
    SELECT 'stg_applications' AS relation, 'is_default' AS column_name, CAST(is_default AS VARCHAR) AS bad_value, CAST(count(*) AS BIGINT) AS n_records
    FROM stg_applications WHERE is_default IS NOT NULL AND is_default NOT IN (0, 1) GROUP BY is_default
    UNION ALL
    SELECT 'fct_applications', 'is_default', CAST(is_default AS VARCHAR), CAST(count(*) AS BIGINT)
    FROM fct_applications WHERE is_default IS NOT NULL AND is_default NOT IN (0, 1) GROUP BY is_default
    UNION ALL
    SELECT 'stg_applications', 'gender', gender, CAST(count(*) AS BIGINT)
    FROM stg_applications WHERE gender IS NOT NULL AND gender NOT IN ('M', 'F', 'Unknown') GROUP BY gender
    UNION ALL
    SELECT 'stg_bureau', 'credit_status', credit_status, CAST(count(*) AS BIGINT)
    FROM stg_bureau WHERE credit_status IS NOT NULL AND credit_status NOT IN ('Active', 'Closed', 'Sold', 'Bad debt') GROUP BY credit_status
    UNION ALL
    SELECT 'dim_applicants', 'age_band', age_band, CAST(count(*) AS BIGINT)
    FROM dim_applicants WHERE age_band IS NOT NULL AND age_band NOT IN ('Under 25', '25-34', '35-44', '45-54', '55-64', '65+') GROUP BY age_band
    UNION ALL
    SELECT 'fct_installments', 'delinquency_bucket', delinquency_bucket, CAST(count(*) AS BIGINT)
    FROM fct_installments WHERE delinquency_bucket IS NOT NULL AND delinquency_bucket NOT IN
        ('No payment recorded', 'On time / Early', '1-30 DPD', '31-60 DPD', '61-90 DPD', '90+ DPD') GROUP BY delinquency_bucket
)
