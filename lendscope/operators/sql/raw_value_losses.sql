SELECT table_name, column_name, raw_non_null, lost FROM (
    SELECT 1 AS pos, 'application_train' AS table_name, 'AMT_INCOME_TOTAL' AS column_name, CAST(count(AMT_INCOME_TOTAL) AS BIGINT) AS raw_non_null,
        CAST(count(*) FILTER (WHERE AMT_INCOME_TOTAL IS NOT NULL AND TRY_CAST(AMT_INCOME_TOTAL AS DECIMAL(24, 9)) IS NULL) AS BIGINT) AS lost FROM application_train
    UNION ALL SELECT 2, 'application_train', 'AMT_CREDIT', count(AMT_CREDIT), count(*) FILTER (WHERE AMT_CREDIT IS NOT NULL AND TRY_CAST(AMT_CREDIT AS DECIMAL(24, 9)) IS NULL) FROM application_train
    UNION ALL SELECT 3, 'application_train', 'AMT_ANNUITY', count(AMT_ANNUITY), count(*) FILTER (WHERE AMT_ANNUITY IS NOT NULL AND TRY_CAST(AMT_ANNUITY AS DECIMAL(24, 9)) IS NULL) FROM application_train
    UNION ALL SELECT 4, 'application_train', 'AMT_GOODS_PRICE', count(AMT_GOODS_PRICE), count(*) FILTER (WHERE AMT_GOODS_PRICE IS NOT NULL AND TRY_CAST(AMT_GOODS_PRICE AS DECIMAL(24, 9)) IS NULL) FROM application_train
    UNION ALL SELECT 5, 'application_train', 'DAYS_BIRTH', count(DAYS_BIRTH), count(*) FILTER (WHERE DAYS_BIRTH IS NOT NULL AND TRY_CAST(DAYS_BIRTH AS BIGINT) IS NULL) FROM application_train
    UNION ALL SELECT 6, 'application_train', 'DAYS_EMPLOYED', count(DAYS_EMPLOYED), count(*) FILTER (WHERE DAYS_EMPLOYED IS NOT NULL AND TRY_CAST(DAYS_EMPLOYED AS BIGINT) IS NULL) FROM application_train
    UNION ALL SELECT 7, 'application_train', 'REGION_RATING_CLIENT', count(REGION_RATING_CLIENT), count(*) FILTER (WHERE REGION_RATING_CLIENT IS NOT NULL AND TRY_CAST(REGION_RATING_CLIENT AS BIGINT) IS NULL) FROM application_train
    UNION ALL SELECT 8, 'application_train', 'EXT_SOURCE_2', count(EXT_SOURCE_2), count(*) FILTER (WHERE EXT_SOURCE_2 IS NOT NULL AND TRY_CAST(EXT_SOURCE_2 AS DECIMAL(24, 9)) IS NULL) FROM application_train
    UNION ALL SELECT 9, 'application_train', 'EXT_SOURCE_3', count(EXT_SOURCE_3), count(*) FILTER (WHERE EXT_SOURCE_3 IS NOT NULL AND TRY_CAST(EXT_SOURCE_3 AS DECIMAL(24, 9)) IS NULL) FROM application_train
    UNION ALL SELECT 10, 'bureau', 'DAYS_CREDIT', count(DAYS_CREDIT), count(*) FILTER (WHERE DAYS_CREDIT IS NOT NULL AND TRY_CAST(DAYS_CREDIT AS BIGINT) IS NULL) FROM bureau
    UNION ALL SELECT 11, 'bureau', 'CREDIT_DAY_OVERDUE', count(CREDIT_DAY_OVERDUE), count(*) FILTER (WHERE CREDIT_DAY_OVERDUE IS NOT NULL AND TRY_CAST(CREDIT_DAY_OVERDUE AS BIGINT) IS NULL) FROM bureau
    UNION ALL SELECT 12, 'bureau', 'AMT_CREDIT_SUM', count(AMT_CREDIT_SUM), count(*) FILTER (WHERE AMT_CREDIT_SUM IS NOT NULL AND TRY_CAST(AMT_CREDIT_SUM AS DECIMAL(24, 9)) IS NULL) FROM bureau
    UNION ALL SELECT 13, 'bureau', 'AMT_CREDIT_SUM_DEBT', count(AMT_CREDIT_SUM_DEBT), count(*) FILTER (WHERE AMT_CREDIT_SUM_DEBT IS NOT NULL AND TRY_CAST(AMT_CREDIT_SUM_DEBT AS DECIMAL(24, 9)) IS NULL) FROM bureau
    UNION ALL SELECT 14, 'bureau', 'AMT_CREDIT_SUM_OVERDUE', count(AMT_CREDIT_SUM_OVERDUE), count(*) FILTER (WHERE AMT_CREDIT_SUM_OVERDUE IS NOT NULL AND TRY_CAST(AMT_CREDIT_SUM_OVERDUE AS DECIMAL(24, 9)) IS NULL) FROM bureau
    UNION ALL SELECT 15, 'installments_payments', 'NUM_INSTALMENT_NUMBER', count(NUM_INSTALMENT_NUMBER), count(*) FILTER (WHERE NUM_INSTALMENT_NUMBER IS NOT NULL AND TRY_CAST(round(NUM_INSTALMENT_NUMBER) AS BIGINT) IS NULL) FROM installments_payments
    UNION ALL SELECT 16, 'installments_payments', 'NUM_INSTALMENT_VERSION', count(NUM_INSTALMENT_VERSION), count(*) FILTER (WHERE NUM_INSTALMENT_VERSION IS NOT NULL AND TRY_CAST(round(NUM_INSTALMENT_VERSION) AS BIGINT) IS NULL) FROM installments_payments
    UNION ALL SELECT 17, 'installments_payments', 'DAYS_INSTALMENT', count(DAYS_INSTALMENT), count(*) FILTER (WHERE DAYS_INSTALMENT IS NOT NULL AND TRY_CAST(round(DAYS_INSTALMENT) AS BIGINT) IS NULL) FROM installments_payments
    UNION ALL SELECT 18, 'installments_payments', 'DAYS_ENTRY_PAYMENT', count(DAYS_ENTRY_PAYMENT), count(*) FILTER (WHERE DAYS_ENTRY_PAYMENT IS NOT NULL AND TRY_CAST(round(DAYS_ENTRY_PAYMENT) AS BIGINT) IS NULL) FROM installments_payments
    UNION ALL SELECT 19, 'installments_payments', 'AMT_INSTALMENT', count(AMT_INSTALMENT), count(*) FILTER (WHERE AMT_INSTALMENT IS NOT NULL AND TRY_CAST(AMT_INSTALMENT AS DECIMAL(24, 9)) IS NULL) FROM installments_payments
    UNION ALL SELECT 20, 'installments_payments', 'AMT_PAYMENT', count(AMT_PAYMENT), count(*) FILTER (WHERE AMT_PAYMENT IS NOT NULL AND TRY_CAST(AMT_PAYMENT AS DECIMAL(24, 9)) IS NULL) FROM installments_payments
)
ORDER BY pos
