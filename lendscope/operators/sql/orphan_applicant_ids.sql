SELECT CAST(i.id AS BIGINT) AS application_id,
    CAST(coalesce((SELECT count(*) FROM bureau b WHERE b.SK_ID_CURR = i.id), 0) AS BIGINT) AS bureau_rows,
    CAST(coalesce((SELECT count(*) FROM installments_payments p WHERE p.SK_ID_CURR = i.id), 0) AS BIGINT) AS payment_rows,
    EXISTS (SELECT 1 FROM application_test t WHERE t.SK_ID_CURR = i.id) AS held_out
FROM (
    SELECT SK_ID_CURR AS id FROM bureau WHERE SK_ID_CURR IS NOT NULL
    UNION
    SELECT SK_ID_CURR FROM installments_payments WHERE SK_ID_CURR IS NOT NULL
) i
WHERE NOT EXISTS (SELECT 1 FROM application_train a WHERE a.SK_ID_CURR = i.id)
