SELECT delinquency_bucket, CAST(count(*) AS BIGINT) AS records
FROM fct_installments
GROUP BY delinquency_bucket
