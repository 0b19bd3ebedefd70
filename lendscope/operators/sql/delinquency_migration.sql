, dated AS (SELECT * FROM scoped_installments WHERE days_late IS NOT NULL),
loans AS (
    SELECT prev_loan_id, application_id, min(days_due) AS first_due, max(greatest(days_due, days_paid)) AS last_day
    FROM dated GROUP BY prev_loan_id, application_id
),
looks AS (
    SELECT prev_loan_id, application_id, unnest(generate_series(first_due, last_day + 29, 30)) AS day FROM loans
),
seen AS (
    SELECT l.prev_loan_id, l.application_id, l.day, l.day - min(r.days_due) AS past_due
    FROM looks l LEFT JOIN dated r
      ON r.prev_loan_id = l.prev_loan_id AND r.application_id = l.application_id AND r.days_due < l.day AND l.day < r.days_paid
    GROUP BY l.prev_loan_id, l.application_id, l.day
),
buckets AS (
    SELECT *, CASE WHEN past_due IS NULL THEN 'On time / Early' WHEN past_due <= 30 THEN '1-30 DPD'
                   WHEN past_due <= 60 THEN '31-60 DPD' WHEN past_due <= 90 THEN '61-90 DPD' ELSE '90+ DPD' END AS bucket
    FROM seen
),
moves AS (
    SELECT prev_loan_id, application_id, bucket AS from_bucket,
           lead(bucket) OVER (PARTITION BY prev_loan_id, application_id ORDER BY day) AS to_bucket
    FROM buckets
)
SELECT from_bucket, to_bucket, count(*) AS moves, count(DISTINCT (prev_loan_id, application_id)) AS loans,
       count(*) / sum(count(*)) OVER (PARTITION BY from_bucket) AS move_share
FROM moves WHERE to_bucket IS NOT NULL
GROUP BY from_bucket, to_bucket
