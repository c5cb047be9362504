SELECT 'loan_daily' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM loan_daily
UNION ALL
SELECT 'customer_attributes' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM customer_attributes
UNION ALL
SELECT 'customer_financials' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM customer_financials
UNION ALL
SELECT 'feature_clickstream' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM feature_clickstream
