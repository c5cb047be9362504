SELECT 'loan_daily' AS table_name, CAST(coalesce(sum(rows), 0) AS BIGINT) AS keyed_rows, CAST(count(*) AS BIGINT) AS keys,
  CAST(coalesce(sum(rows - contents), 0) AS BIGINT) AS repeated_rows, CAST(count(*) FILTER (WHERE contents >= 2) AS BIGINT) AS conflicting_keys
FROM (SELECT Customer_ID, snapshot_date, loan_id, count(*) AS contents, sum(copies) AS rows FROM (SELECT loan_id, Customer_ID, loan_start_date, tenure, installment_num, loan_amt, due_amt, paid_amt, overdue_amt, balance, snapshot_date, count(*) AS copies FROM loan_daily WHERE Customer_ID IS NOT NULL AND (CASE WHEN regexp_full_match(snapshot_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(snapshot_date AS DATE) END) IS NOT NULL AND loan_id IS NOT NULL GROUP BY ALL) GROUP BY Customer_ID, snapshot_date, loan_id)
UNION ALL
SELECT 'customer_attributes' AS table_name, CAST(coalesce(sum(rows), 0) AS BIGINT) AS keyed_rows, CAST(count(*) AS BIGINT) AS keys,
  CAST(coalesce(sum(rows - contents), 0) AS BIGINT) AS repeated_rows, CAST(count(*) FILTER (WHERE contents >= 2) AS BIGINT) AS conflicting_keys
FROM (SELECT Customer_ID, snapshot_date, count(*) AS contents, sum(copies) AS rows FROM (SELECT Customer_ID, Name, Age, SSN, Occupation, snapshot_date, count(*) AS copies FROM customer_attributes WHERE Customer_ID IS NOT NULL AND (CASE WHEN regexp_full_match(snapshot_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(snapshot_date AS DATE) END) IS NOT NULL GROUP BY ALL) GROUP BY Customer_ID, snapshot_date)
UNION ALL
SELECT 'customer_financials' AS table_name, CAST(coalesce(sum(rows), 0) AS BIGINT) AS keyed_rows, CAST(count(*) AS BIGINT) AS keys,
  CAST(coalesce(sum(rows - contents), 0) AS BIGINT) AS repeated_rows, CAST(count(*) FILTER (WHERE contents >= 2) AS BIGINT) AS conflicting_keys
FROM (SELECT Customer_ID, snapshot_date, count(*) AS contents, sum(copies) AS rows FROM (SELECT Customer_ID, Annual_Income, Monthly_Inhand_Salary, Num_Bank_Accounts, Num_Credit_Card, Interest_Rate, Num_of_Loan, Loan_Purposes, Delay_from_due_date, Num_of_Delayed_Payment, Changed_Credit_Limit, Num_Credit_Inquiries, Credit_Mix, Outstanding_Debt, Credit_Utilization_Ratio, Total_EMI_per_month, Amount_invested_monthly, Monthly_Balance, snapshot_date, count(*) AS copies FROM customer_financials WHERE Customer_ID IS NOT NULL AND (CASE WHEN regexp_full_match(snapshot_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(snapshot_date AS DATE) END) IS NOT NULL GROUP BY ALL) GROUP BY Customer_ID, snapshot_date)
UNION ALL
SELECT 'feature_clickstream' AS table_name, CAST(coalesce(sum(rows), 0) AS BIGINT) AS keyed_rows, CAST(count(*) AS BIGINT) AS keys,
  CAST(coalesce(sum(rows - contents), 0) AS BIGINT) AS repeated_rows, CAST(count(*) FILTER (WHERE contents >= 2) AS BIGINT) AS conflicting_keys
FROM (SELECT Customer_ID, snapshot_date, count(*) AS contents, sum(copies) AS rows FROM (SELECT fe_1, fe_2, fe_3, fe_4, fe_5, fe_6, fe_7, fe_8, fe_9, fe_10, fe_11, fe_12, fe_13, fe_14, fe_15, fe_16, fe_17, fe_18, fe_19, fe_20, Customer_ID, snapshot_date, count(*) AS copies FROM feature_clickstream WHERE Customer_ID IS NOT NULL AND (CASE WHEN regexp_full_match(snapshot_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(snapshot_date AS DATE) END) IS NOT NULL GROUP BY ALL) GROUP BY Customer_ID, snapshot_date)
