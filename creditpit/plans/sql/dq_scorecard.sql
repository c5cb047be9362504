WITH c AS (
  SELECT 'loan_daily' AS table_name, 'null_key' AS check_name, count(*) FILTER (WHERE Customer_ID IS NULL OR (CASE WHEN regexp_full_match(snapshot_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(snapshot_date AS DATE) END) IS NULL OR loan_id IS NULL) AS bad_rows, count(*) AS total_rows FROM loan_daily
  UNION ALL SELECT 'loan_daily', 'repeated_row', (SELECT coalesce(sum(copies - 1), 0) FROM (SELECT loan_id, Customer_ID, loan_start_date, tenure, installment_num, loan_amt, due_amt, paid_amt, overdue_amt, balance, snapshot_date, count(*) AS copies FROM loan_daily GROUP BY ALL)), (SELECT count(*) FROM loan_daily)
  UNION ALL SELECT 'loan_daily', 'conflicting_key', (SELECT coalesce(sum(rows) FILTER (WHERE contents >= 2), 0) FROM (SELECT Customer_ID, snapshot_date, loan_id, count(*) AS contents, sum(copies) AS rows FROM (SELECT loan_id, Customer_ID, loan_start_date, tenure, installment_num, loan_amt, due_amt, paid_amt, overdue_amt, balance, snapshot_date, count(*) AS copies FROM loan_daily WHERE Customer_ID IS NOT NULL AND (CASE WHEN regexp_full_match(snapshot_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(snapshot_date AS DATE) END) IS NOT NULL AND loan_id IS NOT NULL GROUP BY ALL) GROUP BY Customer_ID, snapshot_date, loan_id)), (SELECT count(*) FROM loan_daily)
  UNION ALL SELECT 'customer_attributes' AS table_name, 'null_key' AS check_name, count(*) FILTER (WHERE Customer_ID IS NULL OR (CASE WHEN regexp_full_match(snapshot_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(snapshot_date AS DATE) END) IS NULL) AS bad_rows, count(*) AS total_rows FROM customer_attributes
  UNION ALL SELECT 'customer_attributes', 'repeated_row', (SELECT coalesce(sum(copies - 1), 0) FROM (SELECT Customer_ID, Name, Age, SSN, Occupation, snapshot_date, count(*) AS copies FROM customer_attributes GROUP BY ALL)), (SELECT count(*) FROM customer_attributes)
  UNION ALL SELECT 'customer_attributes', 'conflicting_key', (SELECT coalesce(sum(rows) FILTER (WHERE contents >= 2), 0) FROM (SELECT Customer_ID, snapshot_date, count(*) AS contents, sum(copies) AS rows FROM (SELECT Customer_ID, Name, Age, SSN, Occupation, snapshot_date, count(*) AS copies FROM customer_attributes WHERE Customer_ID IS NOT NULL AND (CASE WHEN regexp_full_match(snapshot_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(snapshot_date AS DATE) END) IS NOT NULL GROUP BY ALL) GROUP BY Customer_ID, snapshot_date)), (SELECT count(*) FROM customer_attributes)
  UNION ALL SELECT 'customer_financials' AS table_name, 'null_key' AS check_name, count(*) FILTER (WHERE Customer_ID IS NULL OR (CASE WHEN regexp_full_match(snapshot_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(snapshot_date AS DATE) END) IS NULL) AS bad_rows, count(*) AS total_rows FROM customer_financials
  UNION ALL SELECT 'customer_financials', 'repeated_row', (SELECT coalesce(sum(copies - 1), 0) FROM (SELECT Customer_ID, Annual_Income, Monthly_Inhand_Salary, Num_Bank_Accounts, Num_Credit_Card, Interest_Rate, Num_of_Loan, Loan_Purposes, Delay_from_due_date, Num_of_Delayed_Payment, Changed_Credit_Limit, Num_Credit_Inquiries, Credit_Mix, Outstanding_Debt, Credit_Utilization_Ratio, Total_EMI_per_month, Amount_invested_monthly, Monthly_Balance, snapshot_date, count(*) AS copies FROM customer_financials GROUP BY ALL)), (SELECT count(*) FROM customer_financials)
  UNION ALL SELECT 'customer_financials', 'conflicting_key', (SELECT coalesce(sum(rows) FILTER (WHERE contents >= 2), 0) FROM (SELECT Customer_ID, snapshot_date, count(*) AS contents, sum(copies) AS rows FROM (SELECT Customer_ID, Annual_Income, Monthly_Inhand_Salary, Num_Bank_Accounts, Num_Credit_Card, Interest_Rate, Num_of_Loan, Loan_Purposes, Delay_from_due_date, Num_of_Delayed_Payment, Changed_Credit_Limit, Num_Credit_Inquiries, Credit_Mix, Outstanding_Debt, Credit_Utilization_Ratio, Total_EMI_per_month, Amount_invested_monthly, Monthly_Balance, snapshot_date, count(*) AS copies FROM customer_financials WHERE Customer_ID IS NOT NULL AND (CASE WHEN regexp_full_match(snapshot_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(snapshot_date AS DATE) END) IS NOT NULL GROUP BY ALL) GROUP BY Customer_ID, snapshot_date)), (SELECT count(*) FROM customer_financials)
  UNION ALL SELECT 'feature_clickstream' AS table_name, 'null_key' AS check_name, count(*) FILTER (WHERE Customer_ID IS NULL OR (CASE WHEN regexp_full_match(snapshot_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(snapshot_date AS DATE) END) IS NULL) AS bad_rows, count(*) AS total_rows FROM feature_clickstream
  UNION ALL SELECT 'feature_clickstream', 'repeated_row', (SELECT coalesce(sum(copies - 1), 0) FROM (SELECT fe_1, fe_2, fe_3, fe_4, fe_5, fe_6, fe_7, fe_8, fe_9, fe_10, fe_11, fe_12, fe_13, fe_14, fe_15, fe_16, fe_17, fe_18, fe_19, fe_20, Customer_ID, snapshot_date, count(*) AS copies FROM feature_clickstream GROUP BY ALL)), (SELECT count(*) FROM feature_clickstream)
  UNION ALL SELECT 'feature_clickstream', 'conflicting_key', (SELECT coalesce(sum(rows) FILTER (WHERE contents >= 2), 0) FROM (SELECT Customer_ID, snapshot_date, count(*) AS contents, sum(copies) AS rows FROM (SELECT fe_1, fe_2, fe_3, fe_4, fe_5, fe_6, fe_7, fe_8, fe_9, fe_10, fe_11, fe_12, fe_13, fe_14, fe_15, fe_16, fe_17, fe_18, fe_19, fe_20, Customer_ID, snapshot_date, count(*) AS copies FROM feature_clickstream WHERE Customer_ID IS NOT NULL AND (CASE WHEN regexp_full_match(snapshot_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(snapshot_date AS DATE) END) IS NOT NULL GROUP BY ALL) GROUP BY Customer_ID, snapshot_date)), (SELECT count(*) FROM feature_clickstream)
  UNION ALL SELECT 'customer_attributes', 'age_out_of_range', count(*) FILTER (WHERE (CASE WHEN (CASE WHEN regexp_full_match(regexp_replace(Age, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(Age, '[^0-9.\-]', '', 'g') AS DOUBLE) END) > -2147483649 AND (CASE WHEN regexp_full_match(regexp_replace(Age, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(Age, '[^0-9.\-]', '', 'g') AS DOUBLE) END) < 2147483648 THEN CAST(trunc((CASE WHEN regexp_full_match(regexp_replace(Age, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(Age, '[^0-9.\-]', '', 'g') AS DOUBLE) END)) AS INTEGER) END) IS NULL OR (CASE WHEN (CASE WHEN regexp_full_match(regexp_replace(Age, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(Age, '[^0-9.\-]', '', 'g') AS DOUBLE) END) > -2147483649 AND (CASE WHEN regexp_full_match(regexp_replace(Age, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(Age, '[^0-9.\-]', '', 'g') AS DOUBLE) END) < 2147483648 THEN CAST(trunc((CASE WHEN regexp_full_match(regexp_replace(Age, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(Age, '[^0-9.\-]', '', 'g') AS DOUBLE) END)) AS INTEGER) END) < 18 OR (CASE WHEN (CASE WHEN regexp_full_match(regexp_replace(Age, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(Age, '[^0-9.\-]', '', 'g') AS DOUBLE) END) > -2147483649 AND (CASE WHEN regexp_full_match(regexp_replace(Age, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(Age, '[^0-9.\-]', '', 'g') AS DOUBLE) END) < 2147483648 THEN CAST(trunc((CASE WHEN regexp_full_match(regexp_replace(Age, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(Age, '[^0-9.\-]', '', 'g') AS DOUBLE) END)) AS INTEGER) END) > 100), count(*) FROM customer_attributes
  UNION ALL SELECT 'customer_financials', 'num_of_loan_out_of_range', count(*) FILTER (WHERE (CASE WHEN regexp_full_match(regexp_replace(Num_of_Loan, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(Num_of_Loan, '[^0-9.\-]', '', 'g') AS DOUBLE) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(Num_of_Loan, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(Num_of_Loan, '[^0-9.\-]', '', 'g') AS DOUBLE) END) < 0 OR (CASE WHEN regexp_full_match(regexp_replace(Num_of_Loan, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(Num_of_Loan, '[^0-9.\-]', '', 'g') AS DOUBLE) END) > 50), count(*) FROM customer_financials
  UNION ALL SELECT 'customer_financials', 'income_missing_or_negative', count(*) FILTER (WHERE (CASE WHEN regexp_full_match(regexp_replace(Annual_Income, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(Annual_Income, '[^0-9.\-]', '', 'g') AS DOUBLE) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(Annual_Income, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(Annual_Income, '[^0-9.\-]', '', 'g') AS DOUBLE) END) < 0), count(*) FROM customer_financials),
r AS (SELECT *, CASE WHEN total_rows > 0 THEN bad_rows / total_rows ELSE 0.0 END AS r FROM c)
SELECT table_name, check_name, CAST(bad_rows AS BIGINT) AS bad_rows, CAST(total_rows AS BIGINT) AS total_rows, CAST(r AS DOUBLE) AS bad_rate, CASE WHEN r > 0.2 THEN 'CRITICAL' WHEN r > 0.05 THEN 'WARNING' WHEN r > 0 THEN 'INFO' ELSE 'OK' END AS severity FROM r
