SELECT 'loan_daily' AS table_name, CASE WHEN Customer_ID IS NULL THEN 'null_customer' ELSE 'bad_date' END AS reason, Customer_ID, snapshot_date FROM loan_daily WHERE Customer_ID IS NULL OR (CASE WHEN regexp_full_match(snapshot_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(snapshot_date AS DATE) END) IS NULL
UNION ALL
SELECT 'customer_attributes' AS table_name, CASE WHEN Customer_ID IS NULL THEN 'null_customer' ELSE 'bad_date' END AS reason, Customer_ID, snapshot_date FROM customer_attributes WHERE Customer_ID IS NULL OR (CASE WHEN regexp_full_match(snapshot_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(snapshot_date AS DATE) END) IS NULL
UNION ALL
SELECT 'customer_financials' AS table_name, CASE WHEN Customer_ID IS NULL THEN 'null_customer' ELSE 'bad_date' END AS reason, Customer_ID, snapshot_date FROM customer_financials WHERE Customer_ID IS NULL OR (CASE WHEN regexp_full_match(snapshot_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(snapshot_date AS DATE) END) IS NULL
UNION ALL
SELECT 'feature_clickstream' AS table_name, CASE WHEN Customer_ID IS NULL THEN 'null_customer' ELSE 'bad_date' END AS reason, Customer_ID, snapshot_date FROM feature_clickstream WHERE Customer_ID IS NULL OR (CASE WHEN regexp_full_match(snapshot_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(snapshot_date AS DATE) END) IS NULL
