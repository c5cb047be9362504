WITH silver_loans AS (
  SELECT loan_id, Customer_ID, loan_start_date, tenure, installment_num, loan_amt, due_amt, paid_amt, overdue_amt, balance, snapshot_date FROM (
    SELECT *, row_number() OVER (PARTITION BY Customer_ID, snapshot_date, loan_id
                                 ORDER BY loan_start_date ASC NULLS LAST, tenure ASC NULLS LAST, installment_num ASC NULLS LAST, loan_amt ASC NULLS LAST, due_amt ASC NULLS LAST, paid_amt ASC NULLS LAST, overdue_amt ASC NULLS LAST, balance ASC NULLS LAST) AS rn
    FROM (SELECT loan_id, Customer_ID, (CASE WHEN regexp_full_match(loan_start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(loan_start_date AS DATE) END) AS loan_start_date,
                 (CASE WHEN regexp_full_match(regexp_replace(tenure, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(tenure, '[^0-9.\-]', '', 'g') AS DOUBLE) END) AS tenure, (CASE WHEN regexp_full_match(regexp_replace(installment_num, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(installment_num, '[^0-9.\-]', '', 'g') AS DOUBLE) END) AS installment_num, (CASE WHEN regexp_full_match(regexp_replace(loan_amt, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(loan_amt, '[^0-9.\-]', '', 'g') AS DOUBLE) END) AS loan_amt, (CASE WHEN regexp_full_match(regexp_replace(due_amt, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(due_amt, '[^0-9.\-]', '', 'g') AS DOUBLE) END) AS due_amt, (CASE WHEN regexp_full_match(regexp_replace(paid_amt, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(paid_amt, '[^0-9.\-]', '', 'g') AS DOUBLE) END) AS paid_amt, (CASE WHEN regexp_full_match(regexp_replace(overdue_amt, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(overdue_amt, '[^0-9.\-]', '', 'g') AS DOUBLE) END) AS overdue_amt, (CASE WHEN regexp_full_match(regexp_replace(balance, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(balance, '[^0-9.\-]', '', 'g') AS DOUBLE) END) AS balance, (CASE WHEN regexp_full_match(snapshot_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(snapshot_date AS DATE) END) AS snapshot_date
          FROM loan_daily) t
    WHERE Customer_ID IS NOT NULL AND snapshot_date IS NOT NULL) d
  WHERE rn = 1),
attr_scrubbed AS (
  SELECT Customer_ID, snapshot_date, Name, (CASE WHEN (CASE WHEN regexp_full_match(regexp_replace(Age, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(Age, '[^0-9.\-]', '', 'g') AS DOUBLE) END) > -2147483649 AND (CASE WHEN regexp_full_match(regexp_replace(Age, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(Age, '[^0-9.\-]', '', 'g') AS DOUBLE) END) < 2147483648 THEN CAST(trunc((CASE WHEN regexp_full_match(regexp_replace(Age, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(Age, '[^0-9.\-]', '', 'g') AS DOUBLE) END)) AS INTEGER) END) AS age, regexp_replace(SSN, '[^0-9\-]', '', 'g') AS SSN, Occupation FROM customer_attributes),
attr_median AS (SELECT (SELECT min(x) FROM (SELECT x, row_number() OVER (ORDER BY x) AS rn, count(*) OVER () AS n
        FROM (SELECT age AS x FROM attr_scrubbed) WHERE x IS NOT NULL) WHERE rn >= greatest(1, ceil(CAST(0.5 AS DECIMAL(18,6)) * n))) AS m),
attr_repaired AS (
  SELECT Customer_ID, (CASE WHEN regexp_full_match(snapshot_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(snapshot_date AS DATE) END) AS snapshot_date, Name,
         CAST(CASE WHEN age IS NULL OR age < 18 OR age > 100 THEN (SELECT m FROM attr_median) ELSE age END AS DOUBLE) AS Age,
         SSN, Occupation FROM attr_scrubbed),
fin_scrubbed AS (
  SELECT Customer_ID, snapshot_date, (CASE WHEN regexp_full_match(regexp_replace(Annual_Income, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(Annual_Income, '[^0-9.\-]', '', 'g') AS DOUBLE) END) AS Annual_Income, (CASE WHEN regexp_full_match(regexp_replace(Monthly_Inhand_Salary, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(Monthly_Inhand_Salary, '[^0-9.\-]', '', 'g') AS DOUBLE) END) AS Monthly_Inhand_Salary, (CASE WHEN regexp_full_match(regexp_replace(Num_Bank_Accounts, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(Num_Bank_Accounts, '[^0-9.\-]', '', 'g') AS DOUBLE) END) AS Num_Bank_Accounts, (CASE WHEN regexp_full_match(regexp_replace(Num_Credit_Card, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(Num_Credit_Card, '[^0-9.\-]', '', 'g') AS DOUBLE) END) AS Num_Credit_Card, (CASE WHEN regexp_full_match(regexp_replace(Interest_Rate, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(Interest_Rate, '[^0-9.\-]', '', 'g') AS DOUBLE) END) AS Interest_Rate, (CASE WHEN regexp_full_match(regexp_replace(Num_of_Loan, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(Num_of_Loan, '[^0-9.\-]', '', 'g') AS DOUBLE) END) AS Num_of_Loan, (CASE WHEN regexp_full_match(regexp_replace(Delay_from_due_date, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(Delay_from_due_date, '[^0-9.\-]', '', 'g') AS DOUBLE) END) AS Delay_from_due_date, (CASE WHEN regexp_full_match(regexp_replace(Num_of_Delayed_Payment, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(Num_of_Delayed_Payment, '[^0-9.\-]', '', 'g') AS DOUBLE) END) AS Num_of_Delayed_Payment, (CASE WHEN regexp_full_match(regexp_replace(Changed_Credit_Limit, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(Changed_Credit_Limit, '[^0-9.\-]', '', 'g') AS DOUBLE) END) AS Changed_Credit_Limit, (CASE WHEN regexp_full_match(regexp_replace(Num_Credit_Inquiries, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(Num_Credit_Inquiries, '[^0-9.\-]', '', 'g') AS DOUBLE) END) AS Num_Credit_Inquiries, (CASE WHEN regexp_full_match(regexp_replace(Outstanding_Debt, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(Outstanding_Debt, '[^0-9.\-]', '', 'g') AS DOUBLE) END) AS Outstanding_Debt, (CASE WHEN regexp_full_match(regexp_replace(Credit_Utilization_Ratio, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(Credit_Utilization_Ratio, '[^0-9.\-]', '', 'g') AS DOUBLE) END) AS Credit_Utilization_Ratio, (CASE WHEN regexp_full_match(regexp_replace(Total_EMI_per_month, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(Total_EMI_per_month, '[^0-9.\-]', '', 'g') AS DOUBLE) END) AS Total_EMI_per_month, (CASE WHEN regexp_full_match(regexp_replace(Amount_invested_monthly, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(Amount_invested_monthly, '[^0-9.\-]', '', 'g') AS DOUBLE) END) AS Amount_invested_monthly, (CASE WHEN regexp_full_match(regexp_replace(Monthly_Balance, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(Monthly_Balance, '[^0-9.\-]', '', 'g') AS DOUBLE) END) AS Monthly_Balance, Loan_Purposes, Credit_Mix FROM customer_financials),
fin_stats AS (SELECT (SELECT min(x) FROM (SELECT x, row_number() OVER (ORDER BY x) AS rn, count(*) OVER () AS n
        FROM (SELECT Num_of_Loan AS x FROM fin_scrubbed) WHERE x IS NOT NULL) WHERE rn >= greatest(1, ceil(CAST(0.5 AS DECIMAL(18,6)) * n))) AS med, (SELECT min(x) FROM (SELECT x, row_number() OVER (ORDER BY x) AS rn, count(*) OVER () AS n
        FROM (SELECT Annual_Income AS x FROM fin_scrubbed) WHERE x IS NOT NULL) WHERE rn >= greatest(1, ceil(CAST(0.99 AS DECIMAL(18,6)) * n))) AS cap),
fin_repaired AS (
  SELECT Customer_ID, (CASE WHEN regexp_full_match(snapshot_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(snapshot_date AS DATE) END) AS snapshot_date,
         CASE WHEN Annual_Income IS NULL OR Annual_Income < 0 THEN 0.0
              WHEN Annual_Income > (SELECT cap FROM fin_stats) THEN (SELECT cap FROM fin_stats) ELSE Annual_Income END AS Annual_Income,
         Monthly_Inhand_Salary, Num_Bank_Accounts, Num_Credit_Card, Interest_Rate,
         CASE WHEN Num_of_Loan IS NULL OR Num_of_Loan < 0 OR Num_of_Loan > 50 THEN (SELECT med FROM fin_stats) ELSE Num_of_Loan END AS Num_of_Loan,
         Delay_from_due_date, Num_of_Delayed_Payment, Changed_Credit_Limit, Num_Credit_Inquiries, Outstanding_Debt, Credit_Utilization_Ratio, Total_EMI_per_month, Amount_invested_monthly, Monthly_Balance, Loan_Purposes, Credit_Mix FROM fin_scrubbed),
attr_d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY Customer_ID, snapshot_date ORDER BY Name ASC NULLS LAST, Age ASC NULLS LAST, SSN ASC NULLS LAST, Occupation ASC NULLS LAST) AS rn
  FROM attr_repaired WHERE Customer_ID IS NOT NULL AND snapshot_date IS NOT NULL) WHERE rn = 1),
fin_d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY Customer_ID, snapshot_date ORDER BY Annual_Income ASC NULLS LAST, Monthly_Inhand_Salary ASC NULLS LAST, Num_Bank_Accounts ASC NULLS LAST, Num_Credit_Card ASC NULLS LAST, Interest_Rate ASC NULLS LAST, Num_of_Loan ASC NULLS LAST, Delay_from_due_date ASC NULLS LAST, Num_of_Delayed_Payment ASC NULLS LAST, Changed_Credit_Limit ASC NULLS LAST, Num_Credit_Inquiries ASC NULLS LAST, Outstanding_Debt ASC NULLS LAST, Credit_Utilization_Ratio ASC NULLS LAST, Total_EMI_per_month ASC NULLS LAST, Amount_invested_monthly ASC NULLS LAST, Monthly_Balance ASC NULLS LAST, Loan_Purposes ASC NULLS LAST, Credit_Mix ASC NULLS LAST) AS rn
  FROM fin_repaired WHERE Customer_ID IS NOT NULL AND snapshot_date IS NOT NULL) WHERE rn = 1),
silver_profile AS (
  SELECT a.Customer_ID, a.snapshot_date, a.Name, a.Age, a.SSN, a.Occupation, f.Annual_Income, f.Monthly_Inhand_Salary, f.Num_Bank_Accounts, f.Num_Credit_Card, f.Interest_Rate, f.Num_of_Loan, f.Delay_from_due_date, f.Num_of_Delayed_Payment, f.Changed_Credit_Limit, f.Num_Credit_Inquiries, f.Outstanding_Debt, f.Credit_Utilization_Ratio, f.Total_EMI_per_month, f.Amount_invested_monthly, f.Monthly_Balance, f.Loan_Purposes, f.Credit_Mix
  FROM attr_d a JOIN fin_d f ON a.Customer_ID = f.Customer_ID AND a.snapshot_date = f.snapshot_date),
silver_clicks AS (
  SELECT Customer_ID, snapshot_date, fe_1, fe_2, fe_3, fe_4, fe_5, fe_6, fe_7, fe_8, fe_9, fe_10, fe_11, fe_12, fe_13, fe_14, fe_15, fe_16, fe_17, fe_18, fe_19, fe_20 FROM (
    SELECT *, row_number() OVER (PARTITION BY Customer_ID, snapshot_date ORDER BY fe_1 ASC NULLS LAST, fe_2 ASC NULLS LAST, fe_3 ASC NULLS LAST, fe_4 ASC NULLS LAST, fe_5 ASC NULLS LAST, fe_6 ASC NULLS LAST, fe_7 ASC NULLS LAST, fe_8 ASC NULLS LAST, fe_9 ASC NULLS LAST, fe_10 ASC NULLS LAST, fe_11 ASC NULLS LAST, fe_12 ASC NULLS LAST, fe_13 ASC NULLS LAST, fe_14 ASC NULLS LAST, fe_15 ASC NULLS LAST, fe_16 ASC NULLS LAST, fe_17 ASC NULLS LAST, fe_18 ASC NULLS LAST, fe_19 ASC NULLS LAST, fe_20 ASC NULLS LAST) AS rn
    FROM (SELECT Customer_ID, (CASE WHEN regexp_full_match(snapshot_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(snapshot_date AS DATE) END) AS snapshot_date, (CASE WHEN fe_1 = 'NaN' THEN CAST('NaN' AS DOUBLE) ELSE (CASE WHEN regexp_full_match(fe_1, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(fe_1 AS DOUBLE) END) END) AS fe_1, (CASE WHEN fe_2 = 'NaN' THEN CAST('NaN' AS DOUBLE) ELSE (CASE WHEN regexp_full_match(fe_2, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(fe_2 AS DOUBLE) END) END) AS fe_2, (CASE WHEN fe_3 = 'NaN' THEN CAST('NaN' AS DOUBLE) ELSE (CASE WHEN regexp_full_match(fe_3, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(fe_3 AS DOUBLE) END) END) AS fe_3, (CASE WHEN fe_4 = 'NaN' THEN CAST('NaN' AS DOUBLE) ELSE (CASE WHEN regexp_full_match(fe_4, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(fe_4 AS DOUBLE) END) END) AS fe_4, (CASE WHEN fe_5 = 'NaN' THEN CAST('NaN' AS DOUBLE) ELSE (CASE WHEN regexp_full_match(fe_5, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(fe_5 AS DOUBLE) END) END) AS fe_5, (CASE WHEN fe_6 = 'NaN' THEN CAST('NaN' AS DOUBLE) ELSE (CASE WHEN regexp_full_match(fe_6, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(fe_6 AS DOUBLE) END) END) AS fe_6, (CASE WHEN fe_7 = 'NaN' THEN CAST('NaN' AS DOUBLE) ELSE (CASE WHEN regexp_full_match(fe_7, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(fe_7 AS DOUBLE) END) END) AS fe_7, (CASE WHEN fe_8 = 'NaN' THEN CAST('NaN' AS DOUBLE) ELSE (CASE WHEN regexp_full_match(fe_8, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(fe_8 AS DOUBLE) END) END) AS fe_8, (CASE WHEN fe_9 = 'NaN' THEN CAST('NaN' AS DOUBLE) ELSE (CASE WHEN regexp_full_match(fe_9, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(fe_9 AS DOUBLE) END) END) AS fe_9, (CASE WHEN fe_10 = 'NaN' THEN CAST('NaN' AS DOUBLE) ELSE (CASE WHEN regexp_full_match(fe_10, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(fe_10 AS DOUBLE) END) END) AS fe_10, (CASE WHEN fe_11 = 'NaN' THEN CAST('NaN' AS DOUBLE) ELSE (CASE WHEN regexp_full_match(fe_11, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(fe_11 AS DOUBLE) END) END) AS fe_11, (CASE WHEN fe_12 = 'NaN' THEN CAST('NaN' AS DOUBLE) ELSE (CASE WHEN regexp_full_match(fe_12, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(fe_12 AS DOUBLE) END) END) AS fe_12, (CASE WHEN fe_13 = 'NaN' THEN CAST('NaN' AS DOUBLE) ELSE (CASE WHEN regexp_full_match(fe_13, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(fe_13 AS DOUBLE) END) END) AS fe_13, (CASE WHEN fe_14 = 'NaN' THEN CAST('NaN' AS DOUBLE) ELSE (CASE WHEN regexp_full_match(fe_14, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(fe_14 AS DOUBLE) END) END) AS fe_14, (CASE WHEN fe_15 = 'NaN' THEN CAST('NaN' AS DOUBLE) ELSE (CASE WHEN regexp_full_match(fe_15, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(fe_15 AS DOUBLE) END) END) AS fe_15, (CASE WHEN fe_16 = 'NaN' THEN CAST('NaN' AS DOUBLE) ELSE (CASE WHEN regexp_full_match(fe_16, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(fe_16 AS DOUBLE) END) END) AS fe_16, (CASE WHEN fe_17 = 'NaN' THEN CAST('NaN' AS DOUBLE) ELSE (CASE WHEN regexp_full_match(fe_17, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(fe_17 AS DOUBLE) END) END) AS fe_17, (CASE WHEN fe_18 = 'NaN' THEN CAST('NaN' AS DOUBLE) ELSE (CASE WHEN regexp_full_match(fe_18, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(fe_18 AS DOUBLE) END) END) AS fe_18, (CASE WHEN fe_19 = 'NaN' THEN CAST('NaN' AS DOUBLE) ELSE (CASE WHEN regexp_full_match(fe_19, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(fe_19 AS DOUBLE) END) END) AS fe_19, (CASE WHEN fe_20 = 'NaN' THEN CAST('NaN' AS DOUBLE) ELSE (CASE WHEN regexp_full_match(fe_20, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(fe_20 AS DOUBLE) END) END) AS fe_20 FROM feature_clickstream) t
    WHERE Customer_ID IS NOT NULL AND snapshot_date IS NOT NULL) d WHERE rn = 1)
SELECT 'loans' AS table_name, 'loan_id' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) - count(loan_id) AS BIGINT) AS nulls,
  CAST(count(DISTINCT loan_id) AS BIGINT) AS distinct_values,
  CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS max FROM silver_loans
UNION ALL
SELECT 'loans' AS table_name, 'Customer_ID' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) - count(Customer_ID) AS BIGINT) AS nulls,
  CAST(count(DISTINCT Customer_ID) AS BIGINT) AS distinct_values,
  CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS max FROM silver_loans
UNION ALL
SELECT 'loans' AS table_name, 'loan_start_date' AS column_name, 'date' AS data_type, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) - count(loan_start_date) AS BIGINT) AS nulls,
  CAST(NULL AS BIGINT) AS distinct_values,
  CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS max FROM silver_loans
UNION ALL
SELECT 'loans' AS table_name, 'tenure' AS column_name, 'double' AS data_type, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE tenure IS NULL OR isnan(tenure)) AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS distinct_values,
  avg(tenure) FILTER (WHERE NOT isnan(tenure)) AS mean, stddev_samp(tenure) FILTER (WHERE NOT isnan(tenure)) AS stddev,
  min(tenure) FILTER (WHERE NOT isnan(tenure)) AS min, max(tenure) FILTER (WHERE NOT isnan(tenure)) AS max FROM silver_loans
UNION ALL
SELECT 'loans' AS table_name, 'installment_num' AS column_name, 'double' AS data_type, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE installment_num IS NULL OR isnan(installment_num)) AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS distinct_values,
  avg(installment_num) FILTER (WHERE NOT isnan(installment_num)) AS mean, stddev_samp(installment_num) FILTER (WHERE NOT isnan(installment_num)) AS stddev,
  min(installment_num) FILTER (WHERE NOT isnan(installment_num)) AS min, max(installment_num) FILTER (WHERE NOT isnan(installment_num)) AS max FROM silver_loans
UNION ALL
SELECT 'loans' AS table_name, 'loan_amt' AS column_name, 'double' AS data_type, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE loan_amt IS NULL OR isnan(loan_amt)) AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS distinct_values,
  avg(loan_amt) FILTER (WHERE NOT isnan(loan_amt)) AS mean, stddev_samp(loan_amt) FILTER (WHERE NOT isnan(loan_amt)) AS stddev,
  min(loan_amt) FILTER (WHERE NOT isnan(loan_amt)) AS min, max(loan_amt) FILTER (WHERE NOT isnan(loan_amt)) AS max FROM silver_loans
UNION ALL
SELECT 'loans' AS table_name, 'due_amt' AS column_name, 'double' AS data_type, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE due_amt IS NULL OR isnan(due_amt)) AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS distinct_values,
  avg(due_amt) FILTER (WHERE NOT isnan(due_amt)) AS mean, stddev_samp(due_amt) FILTER (WHERE NOT isnan(due_amt)) AS stddev,
  min(due_amt) FILTER (WHERE NOT isnan(due_amt)) AS min, max(due_amt) FILTER (WHERE NOT isnan(due_amt)) AS max FROM silver_loans
UNION ALL
SELECT 'loans' AS table_name, 'paid_amt' AS column_name, 'double' AS data_type, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE paid_amt IS NULL OR isnan(paid_amt)) AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS distinct_values,
  avg(paid_amt) FILTER (WHERE NOT isnan(paid_amt)) AS mean, stddev_samp(paid_amt) FILTER (WHERE NOT isnan(paid_amt)) AS stddev,
  min(paid_amt) FILTER (WHERE NOT isnan(paid_amt)) AS min, max(paid_amt) FILTER (WHERE NOT isnan(paid_amt)) AS max FROM silver_loans
UNION ALL
SELECT 'loans' AS table_name, 'overdue_amt' AS column_name, 'double' AS data_type, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE overdue_amt IS NULL OR isnan(overdue_amt)) AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS distinct_values,
  avg(overdue_amt) FILTER (WHERE NOT isnan(overdue_amt)) AS mean, stddev_samp(overdue_amt) FILTER (WHERE NOT isnan(overdue_amt)) AS stddev,
  min(overdue_amt) FILTER (WHERE NOT isnan(overdue_amt)) AS min, max(overdue_amt) FILTER (WHERE NOT isnan(overdue_amt)) AS max FROM silver_loans
UNION ALL
SELECT 'loans' AS table_name, 'balance' AS column_name, 'double' AS data_type, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE balance IS NULL OR isnan(balance)) AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS distinct_values,
  avg(balance) FILTER (WHERE NOT isnan(balance)) AS mean, stddev_samp(balance) FILTER (WHERE NOT isnan(balance)) AS stddev,
  min(balance) FILTER (WHERE NOT isnan(balance)) AS min, max(balance) FILTER (WHERE NOT isnan(balance)) AS max FROM silver_loans
UNION ALL
SELECT 'loans' AS table_name, 'snapshot_date' AS column_name, 'date' AS data_type, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) - count(snapshot_date) AS BIGINT) AS nulls,
  CAST(NULL AS BIGINT) AS distinct_values,
  CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS max FROM silver_loans
UNION ALL
SELECT 'profile' AS table_name, 'Customer_ID' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) - count(Customer_ID) AS BIGINT) AS nulls,
  CAST(count(DISTINCT Customer_ID) AS BIGINT) AS distinct_values,
  CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS max FROM silver_profile
UNION ALL
SELECT 'profile' AS table_name, 'snapshot_date' AS column_name, 'date' AS data_type, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) - count(snapshot_date) AS BIGINT) AS nulls,
  CAST(NULL AS BIGINT) AS distinct_values,
  CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS max FROM silver_profile
UNION ALL
SELECT 'profile' AS table_name, 'Name' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) - count(Name) AS BIGINT) AS nulls,
  CAST(count(DISTINCT Name) AS BIGINT) AS distinct_values,
  CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS max FROM silver_profile
UNION ALL
SELECT 'profile' AS table_name, 'Age' AS column_name, 'double' AS data_type, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE Age IS NULL OR isnan(Age)) AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS distinct_values,
  avg(Age) FILTER (WHERE NOT isnan(Age)) AS mean, stddev_samp(Age) FILTER (WHERE NOT isnan(Age)) AS stddev,
  min(Age) FILTER (WHERE NOT isnan(Age)) AS min, max(Age) FILTER (WHERE NOT isnan(Age)) AS max FROM silver_profile
UNION ALL
SELECT 'profile' AS table_name, 'SSN' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) - count(SSN) AS BIGINT) AS nulls,
  CAST(count(DISTINCT SSN) AS BIGINT) AS distinct_values,
  CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS max FROM silver_profile
UNION ALL
SELECT 'profile' AS table_name, 'Occupation' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) - count(Occupation) AS BIGINT) AS nulls,
  CAST(count(DISTINCT Occupation) AS BIGINT) AS distinct_values,
  CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS max FROM silver_profile
UNION ALL
SELECT 'profile' AS table_name, 'Annual_Income' AS column_name, 'double' AS data_type, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE Annual_Income IS NULL OR isnan(Annual_Income)) AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS distinct_values,
  avg(Annual_Income) FILTER (WHERE NOT isnan(Annual_Income)) AS mean, stddev_samp(Annual_Income) FILTER (WHERE NOT isnan(Annual_Income)) AS stddev,
  min(Annual_Income) FILTER (WHERE NOT isnan(Annual_Income)) AS min, max(Annual_Income) FILTER (WHERE NOT isnan(Annual_Income)) AS max FROM silver_profile
UNION ALL
SELECT 'profile' AS table_name, 'Monthly_Inhand_Salary' AS column_name, 'double' AS data_type, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE Monthly_Inhand_Salary IS NULL OR isnan(Monthly_Inhand_Salary)) AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS distinct_values,
  avg(Monthly_Inhand_Salary) FILTER (WHERE NOT isnan(Monthly_Inhand_Salary)) AS mean, stddev_samp(Monthly_Inhand_Salary) FILTER (WHERE NOT isnan(Monthly_Inhand_Salary)) AS stddev,
  min(Monthly_Inhand_Salary) FILTER (WHERE NOT isnan(Monthly_Inhand_Salary)) AS min, max(Monthly_Inhand_Salary) FILTER (WHERE NOT isnan(Monthly_Inhand_Salary)) AS max FROM silver_profile
UNION ALL
SELECT 'profile' AS table_name, 'Num_Bank_Accounts' AS column_name, 'double' AS data_type, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE Num_Bank_Accounts IS NULL OR isnan(Num_Bank_Accounts)) AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS distinct_values,
  avg(Num_Bank_Accounts) FILTER (WHERE NOT isnan(Num_Bank_Accounts)) AS mean, stddev_samp(Num_Bank_Accounts) FILTER (WHERE NOT isnan(Num_Bank_Accounts)) AS stddev,
  min(Num_Bank_Accounts) FILTER (WHERE NOT isnan(Num_Bank_Accounts)) AS min, max(Num_Bank_Accounts) FILTER (WHERE NOT isnan(Num_Bank_Accounts)) AS max FROM silver_profile
UNION ALL
SELECT 'profile' AS table_name, 'Num_Credit_Card' AS column_name, 'double' AS data_type, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE Num_Credit_Card IS NULL OR isnan(Num_Credit_Card)) AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS distinct_values,
  avg(Num_Credit_Card) FILTER (WHERE NOT isnan(Num_Credit_Card)) AS mean, stddev_samp(Num_Credit_Card) FILTER (WHERE NOT isnan(Num_Credit_Card)) AS stddev,
  min(Num_Credit_Card) FILTER (WHERE NOT isnan(Num_Credit_Card)) AS min, max(Num_Credit_Card) FILTER (WHERE NOT isnan(Num_Credit_Card)) AS max FROM silver_profile
UNION ALL
SELECT 'profile' AS table_name, 'Interest_Rate' AS column_name, 'double' AS data_type, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE Interest_Rate IS NULL OR isnan(Interest_Rate)) AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS distinct_values,
  avg(Interest_Rate) FILTER (WHERE NOT isnan(Interest_Rate)) AS mean, stddev_samp(Interest_Rate) FILTER (WHERE NOT isnan(Interest_Rate)) AS stddev,
  min(Interest_Rate) FILTER (WHERE NOT isnan(Interest_Rate)) AS min, max(Interest_Rate) FILTER (WHERE NOT isnan(Interest_Rate)) AS max FROM silver_profile
UNION ALL
SELECT 'profile' AS table_name, 'Num_of_Loan' AS column_name, 'double' AS data_type, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE Num_of_Loan IS NULL OR isnan(Num_of_Loan)) AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS distinct_values,
  avg(Num_of_Loan) FILTER (WHERE NOT isnan(Num_of_Loan)) AS mean, stddev_samp(Num_of_Loan) FILTER (WHERE NOT isnan(Num_of_Loan)) AS stddev,
  min(Num_of_Loan) FILTER (WHERE NOT isnan(Num_of_Loan)) AS min, max(Num_of_Loan) FILTER (WHERE NOT isnan(Num_of_Loan)) AS max FROM silver_profile
UNION ALL
SELECT 'profile' AS table_name, 'Delay_from_due_date' AS column_name, 'double' AS data_type, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE Delay_from_due_date IS NULL OR isnan(Delay_from_due_date)) AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS distinct_values,
  avg(Delay_from_due_date) FILTER (WHERE NOT isnan(Delay_from_due_date)) AS mean, stddev_samp(Delay_from_due_date) FILTER (WHERE NOT isnan(Delay_from_due_date)) AS stddev,
  min(Delay_from_due_date) FILTER (WHERE NOT isnan(Delay_from_due_date)) AS min, max(Delay_from_due_date) FILTER (WHERE NOT isnan(Delay_from_due_date)) AS max FROM silver_profile
UNION ALL
SELECT 'profile' AS table_name, 'Num_of_Delayed_Payment' AS column_name, 'double' AS data_type, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE Num_of_Delayed_Payment IS NULL OR isnan(Num_of_Delayed_Payment)) AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS distinct_values,
  avg(Num_of_Delayed_Payment) FILTER (WHERE NOT isnan(Num_of_Delayed_Payment)) AS mean, stddev_samp(Num_of_Delayed_Payment) FILTER (WHERE NOT isnan(Num_of_Delayed_Payment)) AS stddev,
  min(Num_of_Delayed_Payment) FILTER (WHERE NOT isnan(Num_of_Delayed_Payment)) AS min, max(Num_of_Delayed_Payment) FILTER (WHERE NOT isnan(Num_of_Delayed_Payment)) AS max FROM silver_profile
UNION ALL
SELECT 'profile' AS table_name, 'Changed_Credit_Limit' AS column_name, 'double' AS data_type, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE Changed_Credit_Limit IS NULL OR isnan(Changed_Credit_Limit)) AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS distinct_values,
  avg(Changed_Credit_Limit) FILTER (WHERE NOT isnan(Changed_Credit_Limit)) AS mean, stddev_samp(Changed_Credit_Limit) FILTER (WHERE NOT isnan(Changed_Credit_Limit)) AS stddev,
  min(Changed_Credit_Limit) FILTER (WHERE NOT isnan(Changed_Credit_Limit)) AS min, max(Changed_Credit_Limit) FILTER (WHERE NOT isnan(Changed_Credit_Limit)) AS max FROM silver_profile
UNION ALL
SELECT 'profile' AS table_name, 'Num_Credit_Inquiries' AS column_name, 'double' AS data_type, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE Num_Credit_Inquiries IS NULL OR isnan(Num_Credit_Inquiries)) AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS distinct_values,
  avg(Num_Credit_Inquiries) FILTER (WHERE NOT isnan(Num_Credit_Inquiries)) AS mean, stddev_samp(Num_Credit_Inquiries) FILTER (WHERE NOT isnan(Num_Credit_Inquiries)) AS stddev,
  min(Num_Credit_Inquiries) FILTER (WHERE NOT isnan(Num_Credit_Inquiries)) AS min, max(Num_Credit_Inquiries) FILTER (WHERE NOT isnan(Num_Credit_Inquiries)) AS max FROM silver_profile
UNION ALL
SELECT 'profile' AS table_name, 'Outstanding_Debt' AS column_name, 'double' AS data_type, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE Outstanding_Debt IS NULL OR isnan(Outstanding_Debt)) AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS distinct_values,
  avg(Outstanding_Debt) FILTER (WHERE NOT isnan(Outstanding_Debt)) AS mean, stddev_samp(Outstanding_Debt) FILTER (WHERE NOT isnan(Outstanding_Debt)) AS stddev,
  min(Outstanding_Debt) FILTER (WHERE NOT isnan(Outstanding_Debt)) AS min, max(Outstanding_Debt) FILTER (WHERE NOT isnan(Outstanding_Debt)) AS max FROM silver_profile
UNION ALL
SELECT 'profile' AS table_name, 'Credit_Utilization_Ratio' AS column_name, 'double' AS data_type, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE Credit_Utilization_Ratio IS NULL OR isnan(Credit_Utilization_Ratio)) AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS distinct_values,
  avg(Credit_Utilization_Ratio) FILTER (WHERE NOT isnan(Credit_Utilization_Ratio)) AS mean, stddev_samp(Credit_Utilization_Ratio) FILTER (WHERE NOT isnan(Credit_Utilization_Ratio)) AS stddev,
  min(Credit_Utilization_Ratio) FILTER (WHERE NOT isnan(Credit_Utilization_Ratio)) AS min, max(Credit_Utilization_Ratio) FILTER (WHERE NOT isnan(Credit_Utilization_Ratio)) AS max FROM silver_profile
UNION ALL
SELECT 'profile' AS table_name, 'Total_EMI_per_month' AS column_name, 'double' AS data_type, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE Total_EMI_per_month IS NULL OR isnan(Total_EMI_per_month)) AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS distinct_values,
  avg(Total_EMI_per_month) FILTER (WHERE NOT isnan(Total_EMI_per_month)) AS mean, stddev_samp(Total_EMI_per_month) FILTER (WHERE NOT isnan(Total_EMI_per_month)) AS stddev,
  min(Total_EMI_per_month) FILTER (WHERE NOT isnan(Total_EMI_per_month)) AS min, max(Total_EMI_per_month) FILTER (WHERE NOT isnan(Total_EMI_per_month)) AS max FROM silver_profile
UNION ALL
SELECT 'profile' AS table_name, 'Amount_invested_monthly' AS column_name, 'double' AS data_type, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE Amount_invested_monthly IS NULL OR isnan(Amount_invested_monthly)) AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS distinct_values,
  avg(Amount_invested_monthly) FILTER (WHERE NOT isnan(Amount_invested_monthly)) AS mean, stddev_samp(Amount_invested_monthly) FILTER (WHERE NOT isnan(Amount_invested_monthly)) AS stddev,
  min(Amount_invested_monthly) FILTER (WHERE NOT isnan(Amount_invested_monthly)) AS min, max(Amount_invested_monthly) FILTER (WHERE NOT isnan(Amount_invested_monthly)) AS max FROM silver_profile
UNION ALL
SELECT 'profile' AS table_name, 'Monthly_Balance' AS column_name, 'double' AS data_type, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE Monthly_Balance IS NULL OR isnan(Monthly_Balance)) AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS distinct_values,
  avg(Monthly_Balance) FILTER (WHERE NOT isnan(Monthly_Balance)) AS mean, stddev_samp(Monthly_Balance) FILTER (WHERE NOT isnan(Monthly_Balance)) AS stddev,
  min(Monthly_Balance) FILTER (WHERE NOT isnan(Monthly_Balance)) AS min, max(Monthly_Balance) FILTER (WHERE NOT isnan(Monthly_Balance)) AS max FROM silver_profile
UNION ALL
SELECT 'profile' AS table_name, 'Loan_Purposes' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) - count(Loan_Purposes) AS BIGINT) AS nulls,
  CAST(count(DISTINCT Loan_Purposes) AS BIGINT) AS distinct_values,
  CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS max FROM silver_profile
UNION ALL
SELECT 'profile' AS table_name, 'Credit_Mix' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) - count(Credit_Mix) AS BIGINT) AS nulls,
  CAST(count(DISTINCT Credit_Mix) AS BIGINT) AS distinct_values,
  CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS max FROM silver_profile
UNION ALL
SELECT 'clickstream' AS table_name, 'Customer_ID' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) - count(Customer_ID) AS BIGINT) AS nulls,
  CAST(count(DISTINCT Customer_ID) AS BIGINT) AS distinct_values,
  CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS max FROM silver_clicks
UNION ALL
SELECT 'clickstream' AS table_name, 'snapshot_date' AS column_name, 'date' AS data_type, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) - count(snapshot_date) AS BIGINT) AS nulls,
  CAST(NULL AS BIGINT) AS distinct_values,
  CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS max FROM silver_clicks
UNION ALL
SELECT 'clickstream' AS table_name, 'fe_1' AS column_name, 'double' AS data_type, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE fe_1 IS NULL OR isnan(fe_1)) AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS distinct_values,
  avg(fe_1) FILTER (WHERE NOT isnan(fe_1)) AS mean, stddev_samp(fe_1) FILTER (WHERE NOT isnan(fe_1)) AS stddev,
  min(fe_1) FILTER (WHERE NOT isnan(fe_1)) AS min, max(fe_1) FILTER (WHERE NOT isnan(fe_1)) AS max FROM silver_clicks
UNION ALL
SELECT 'clickstream' AS table_name, 'fe_2' AS column_name, 'double' AS data_type, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE fe_2 IS NULL OR isnan(fe_2)) AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS distinct_values,
  avg(fe_2) FILTER (WHERE NOT isnan(fe_2)) AS mean, stddev_samp(fe_2) FILTER (WHERE NOT isnan(fe_2)) AS stddev,
  min(fe_2) FILTER (WHERE NOT isnan(fe_2)) AS min, max(fe_2) FILTER (WHERE NOT isnan(fe_2)) AS max FROM silver_clicks
UNION ALL
SELECT 'clickstream' AS table_name, 'fe_3' AS column_name, 'double' AS data_type, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE fe_3 IS NULL OR isnan(fe_3)) AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS distinct_values,
  avg(fe_3) FILTER (WHERE NOT isnan(fe_3)) AS mean, stddev_samp(fe_3) FILTER (WHERE NOT isnan(fe_3)) AS stddev,
  min(fe_3) FILTER (WHERE NOT isnan(fe_3)) AS min, max(fe_3) FILTER (WHERE NOT isnan(fe_3)) AS max FROM silver_clicks
UNION ALL
SELECT 'clickstream' AS table_name, 'fe_4' AS column_name, 'double' AS data_type, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE fe_4 IS NULL OR isnan(fe_4)) AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS distinct_values,
  avg(fe_4) FILTER (WHERE NOT isnan(fe_4)) AS mean, stddev_samp(fe_4) FILTER (WHERE NOT isnan(fe_4)) AS stddev,
  min(fe_4) FILTER (WHERE NOT isnan(fe_4)) AS min, max(fe_4) FILTER (WHERE NOT isnan(fe_4)) AS max FROM silver_clicks
UNION ALL
SELECT 'clickstream' AS table_name, 'fe_5' AS column_name, 'double' AS data_type, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE fe_5 IS NULL OR isnan(fe_5)) AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS distinct_values,
  avg(fe_5) FILTER (WHERE NOT isnan(fe_5)) AS mean, stddev_samp(fe_5) FILTER (WHERE NOT isnan(fe_5)) AS stddev,
  min(fe_5) FILTER (WHERE NOT isnan(fe_5)) AS min, max(fe_5) FILTER (WHERE NOT isnan(fe_5)) AS max FROM silver_clicks
UNION ALL
SELECT 'clickstream' AS table_name, 'fe_6' AS column_name, 'double' AS data_type, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE fe_6 IS NULL OR isnan(fe_6)) AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS distinct_values,
  avg(fe_6) FILTER (WHERE NOT isnan(fe_6)) AS mean, stddev_samp(fe_6) FILTER (WHERE NOT isnan(fe_6)) AS stddev,
  min(fe_6) FILTER (WHERE NOT isnan(fe_6)) AS min, max(fe_6) FILTER (WHERE NOT isnan(fe_6)) AS max FROM silver_clicks
UNION ALL
SELECT 'clickstream' AS table_name, 'fe_7' AS column_name, 'double' AS data_type, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE fe_7 IS NULL OR isnan(fe_7)) AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS distinct_values,
  avg(fe_7) FILTER (WHERE NOT isnan(fe_7)) AS mean, stddev_samp(fe_7) FILTER (WHERE NOT isnan(fe_7)) AS stddev,
  min(fe_7) FILTER (WHERE NOT isnan(fe_7)) AS min, max(fe_7) FILTER (WHERE NOT isnan(fe_7)) AS max FROM silver_clicks
UNION ALL
SELECT 'clickstream' AS table_name, 'fe_8' AS column_name, 'double' AS data_type, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE fe_8 IS NULL OR isnan(fe_8)) AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS distinct_values,
  avg(fe_8) FILTER (WHERE NOT isnan(fe_8)) AS mean, stddev_samp(fe_8) FILTER (WHERE NOT isnan(fe_8)) AS stddev,
  min(fe_8) FILTER (WHERE NOT isnan(fe_8)) AS min, max(fe_8) FILTER (WHERE NOT isnan(fe_8)) AS max FROM silver_clicks
UNION ALL
SELECT 'clickstream' AS table_name, 'fe_9' AS column_name, 'double' AS data_type, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE fe_9 IS NULL OR isnan(fe_9)) AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS distinct_values,
  avg(fe_9) FILTER (WHERE NOT isnan(fe_9)) AS mean, stddev_samp(fe_9) FILTER (WHERE NOT isnan(fe_9)) AS stddev,
  min(fe_9) FILTER (WHERE NOT isnan(fe_9)) AS min, max(fe_9) FILTER (WHERE NOT isnan(fe_9)) AS max FROM silver_clicks
UNION ALL
SELECT 'clickstream' AS table_name, 'fe_10' AS column_name, 'double' AS data_type, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE fe_10 IS NULL OR isnan(fe_10)) AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS distinct_values,
  avg(fe_10) FILTER (WHERE NOT isnan(fe_10)) AS mean, stddev_samp(fe_10) FILTER (WHERE NOT isnan(fe_10)) AS stddev,
  min(fe_10) FILTER (WHERE NOT isnan(fe_10)) AS min, max(fe_10) FILTER (WHERE NOT isnan(fe_10)) AS max FROM silver_clicks
UNION ALL
SELECT 'clickstream' AS table_name, 'fe_11' AS column_name, 'double' AS data_type, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE fe_11 IS NULL OR isnan(fe_11)) AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS distinct_values,
  avg(fe_11) FILTER (WHERE NOT isnan(fe_11)) AS mean, stddev_samp(fe_11) FILTER (WHERE NOT isnan(fe_11)) AS stddev,
  min(fe_11) FILTER (WHERE NOT isnan(fe_11)) AS min, max(fe_11) FILTER (WHERE NOT isnan(fe_11)) AS max FROM silver_clicks
UNION ALL
SELECT 'clickstream' AS table_name, 'fe_12' AS column_name, 'double' AS data_type, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE fe_12 IS NULL OR isnan(fe_12)) AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS distinct_values,
  avg(fe_12) FILTER (WHERE NOT isnan(fe_12)) AS mean, stddev_samp(fe_12) FILTER (WHERE NOT isnan(fe_12)) AS stddev,
  min(fe_12) FILTER (WHERE NOT isnan(fe_12)) AS min, max(fe_12) FILTER (WHERE NOT isnan(fe_12)) AS max FROM silver_clicks
UNION ALL
SELECT 'clickstream' AS table_name, 'fe_13' AS column_name, 'double' AS data_type, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE fe_13 IS NULL OR isnan(fe_13)) AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS distinct_values,
  avg(fe_13) FILTER (WHERE NOT isnan(fe_13)) AS mean, stddev_samp(fe_13) FILTER (WHERE NOT isnan(fe_13)) AS stddev,
  min(fe_13) FILTER (WHERE NOT isnan(fe_13)) AS min, max(fe_13) FILTER (WHERE NOT isnan(fe_13)) AS max FROM silver_clicks
UNION ALL
SELECT 'clickstream' AS table_name, 'fe_14' AS column_name, 'double' AS data_type, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE fe_14 IS NULL OR isnan(fe_14)) AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS distinct_values,
  avg(fe_14) FILTER (WHERE NOT isnan(fe_14)) AS mean, stddev_samp(fe_14) FILTER (WHERE NOT isnan(fe_14)) AS stddev,
  min(fe_14) FILTER (WHERE NOT isnan(fe_14)) AS min, max(fe_14) FILTER (WHERE NOT isnan(fe_14)) AS max FROM silver_clicks
UNION ALL
SELECT 'clickstream' AS table_name, 'fe_15' AS column_name, 'double' AS data_type, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE fe_15 IS NULL OR isnan(fe_15)) AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS distinct_values,
  avg(fe_15) FILTER (WHERE NOT isnan(fe_15)) AS mean, stddev_samp(fe_15) FILTER (WHERE NOT isnan(fe_15)) AS stddev,
  min(fe_15) FILTER (WHERE NOT isnan(fe_15)) AS min, max(fe_15) FILTER (WHERE NOT isnan(fe_15)) AS max FROM silver_clicks
UNION ALL
SELECT 'clickstream' AS table_name, 'fe_16' AS column_name, 'double' AS data_type, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE fe_16 IS NULL OR isnan(fe_16)) AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS distinct_values,
  avg(fe_16) FILTER (WHERE NOT isnan(fe_16)) AS mean, stddev_samp(fe_16) FILTER (WHERE NOT isnan(fe_16)) AS stddev,
  min(fe_16) FILTER (WHERE NOT isnan(fe_16)) AS min, max(fe_16) FILTER (WHERE NOT isnan(fe_16)) AS max FROM silver_clicks
UNION ALL
SELECT 'clickstream' AS table_name, 'fe_17' AS column_name, 'double' AS data_type, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE fe_17 IS NULL OR isnan(fe_17)) AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS distinct_values,
  avg(fe_17) FILTER (WHERE NOT isnan(fe_17)) AS mean, stddev_samp(fe_17) FILTER (WHERE NOT isnan(fe_17)) AS stddev,
  min(fe_17) FILTER (WHERE NOT isnan(fe_17)) AS min, max(fe_17) FILTER (WHERE NOT isnan(fe_17)) AS max FROM silver_clicks
UNION ALL
SELECT 'clickstream' AS table_name, 'fe_18' AS column_name, 'double' AS data_type, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE fe_18 IS NULL OR isnan(fe_18)) AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS distinct_values,
  avg(fe_18) FILTER (WHERE NOT isnan(fe_18)) AS mean, stddev_samp(fe_18) FILTER (WHERE NOT isnan(fe_18)) AS stddev,
  min(fe_18) FILTER (WHERE NOT isnan(fe_18)) AS min, max(fe_18) FILTER (WHERE NOT isnan(fe_18)) AS max FROM silver_clicks
UNION ALL
SELECT 'clickstream' AS table_name, 'fe_19' AS column_name, 'double' AS data_type, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE fe_19 IS NULL OR isnan(fe_19)) AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS distinct_values,
  avg(fe_19) FILTER (WHERE NOT isnan(fe_19)) AS mean, stddev_samp(fe_19) FILTER (WHERE NOT isnan(fe_19)) AS stddev,
  min(fe_19) FILTER (WHERE NOT isnan(fe_19)) AS min, max(fe_19) FILTER (WHERE NOT isnan(fe_19)) AS max FROM silver_clicks
UNION ALL
SELECT 'clickstream' AS table_name, 'fe_20' AS column_name, 'double' AS data_type, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE fe_20 IS NULL OR isnan(fe_20)) AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS distinct_values,
  avg(fe_20) FILTER (WHERE NOT isnan(fe_20)) AS mean, stddev_samp(fe_20) FILTER (WHERE NOT isnan(fe_20)) AS stddev,
  min(fe_20) FILTER (WHERE NOT isnan(fe_20)) AS min, max(fe_20) FILTER (WHERE NOT isnan(fe_20)) AS max FROM silver_clicks
