, people AS (
    SELECT d.*, p.is_default, p.late_payment_rate > 0.25 AS is_flagged
    FROM dim_applicants d JOIN applicant_credit_profile p USING (application_id)
),
described AS (
    SELECT 'gender' AS attribute, gender AS value, is_default, is_flagged FROM people
    UNION ALL SELECT 'age_band', age_band, is_default, is_flagged FROM people
    UNION ALL SELECT 'education', education, is_default, is_flagged FROM people
    UNION ALL SELECT 'family_status', family_status, is_default, is_flagged FROM people
    UNION ALL SELECT 'income_band', income_band, is_default, is_flagged FROM people
),
present AS (SELECT DISTINCT attribute, value FROM described)
SELECT v.attribute, v.value,
       count(*) FILTER (own) AS applicants,
       count(*) FILTER (own AND is_flagged) AS flagged,
       avg(CAST(is_flagged AS INT)) FILTER (own) AS flagged_rate,
       avg(CAST(NOT is_flagged AS INT)) FILTER (own) / nullif(avg(CAST(NOT is_flagged AS INT)) FILTER (NOT own), 0) AS pass_ratio,
       count(*) FILTER (own AND is_default = 0) AS non_defaulters,
       avg(CAST(is_flagged AS INT)) FILTER (own AND is_default = 0) AS false_flag_rate,
       avg(is_default) FILTER (own AND is_flagged) AS flagged_default_rate
FROM present v JOIN described d ON d.attribute = v.attribute,
     LATERAL (SELECT d.value IS NOT DISTINCT FROM v.value AS own)
GROUP BY v.attribute, v.value
