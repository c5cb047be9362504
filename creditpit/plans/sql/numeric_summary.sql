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
SELECT 'loans' AS table_name, 'tenure' AS column_name, CAST(count(x) AS BIGINT) AS n, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min, max(x) AS max
  FROM (SELECT CASE WHEN isnan(tenure) THEN NULL ELSE tenure END AS x FROM silver_loans)
UNION ALL
SELECT 'loans' AS table_name, 'installment_num' AS column_name, CAST(count(x) AS BIGINT) AS n, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min, max(x) AS max
  FROM (SELECT CASE WHEN isnan(installment_num) THEN NULL ELSE installment_num END AS x FROM silver_loans)
UNION ALL
SELECT 'loans' AS table_name, 'loan_amt' AS column_name, CAST(count(x) AS BIGINT) AS n, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min, max(x) AS max
  FROM (SELECT CASE WHEN isnan(loan_amt) THEN NULL ELSE loan_amt END AS x FROM silver_loans)
UNION ALL
SELECT 'loans' AS table_name, 'due_amt' AS column_name, CAST(count(x) AS BIGINT) AS n, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min, max(x) AS max
  FROM (SELECT CASE WHEN isnan(due_amt) THEN NULL ELSE due_amt END AS x FROM silver_loans)
UNION ALL
SELECT 'loans' AS table_name, 'paid_amt' AS column_name, CAST(count(x) AS BIGINT) AS n, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min, max(x) AS max
  FROM (SELECT CASE WHEN isnan(paid_amt) THEN NULL ELSE paid_amt END AS x FROM silver_loans)
UNION ALL
SELECT 'loans' AS table_name, 'overdue_amt' AS column_name, CAST(count(x) AS BIGINT) AS n, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min, max(x) AS max
  FROM (SELECT CASE WHEN isnan(overdue_amt) THEN NULL ELSE overdue_amt END AS x FROM silver_loans)
UNION ALL
SELECT 'loans' AS table_name, 'balance' AS column_name, CAST(count(x) AS BIGINT) AS n, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min, max(x) AS max
  FROM (SELECT CASE WHEN isnan(balance) THEN NULL ELSE balance END AS x FROM silver_loans)
UNION ALL
SELECT 'profile' AS table_name, 'Age' AS column_name, CAST(count(x) AS BIGINT) AS n, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min, max(x) AS max
  FROM (SELECT CASE WHEN isnan(Age) THEN NULL ELSE Age END AS x FROM silver_profile)
UNION ALL
SELECT 'profile' AS table_name, 'Annual_Income' AS column_name, CAST(count(x) AS BIGINT) AS n, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min, max(x) AS max
  FROM (SELECT CASE WHEN isnan(Annual_Income) THEN NULL ELSE Annual_Income END AS x FROM silver_profile)
UNION ALL
SELECT 'profile' AS table_name, 'Monthly_Inhand_Salary' AS column_name, CAST(count(x) AS BIGINT) AS n, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min, max(x) AS max
  FROM (SELECT CASE WHEN isnan(Monthly_Inhand_Salary) THEN NULL ELSE Monthly_Inhand_Salary END AS x FROM silver_profile)
UNION ALL
SELECT 'profile' AS table_name, 'Num_Bank_Accounts' AS column_name, CAST(count(x) AS BIGINT) AS n, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min, max(x) AS max
  FROM (SELECT CASE WHEN isnan(Num_Bank_Accounts) THEN NULL ELSE Num_Bank_Accounts END AS x FROM silver_profile)
UNION ALL
SELECT 'profile' AS table_name, 'Num_Credit_Card' AS column_name, CAST(count(x) AS BIGINT) AS n, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min, max(x) AS max
  FROM (SELECT CASE WHEN isnan(Num_Credit_Card) THEN NULL ELSE Num_Credit_Card END AS x FROM silver_profile)
UNION ALL
SELECT 'profile' AS table_name, 'Interest_Rate' AS column_name, CAST(count(x) AS BIGINT) AS n, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min, max(x) AS max
  FROM (SELECT CASE WHEN isnan(Interest_Rate) THEN NULL ELSE Interest_Rate END AS x FROM silver_profile)
UNION ALL
SELECT 'profile' AS table_name, 'Num_of_Loan' AS column_name, CAST(count(x) AS BIGINT) AS n, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min, max(x) AS max
  FROM (SELECT CASE WHEN isnan(Num_of_Loan) THEN NULL ELSE Num_of_Loan END AS x FROM silver_profile)
UNION ALL
SELECT 'profile' AS table_name, 'Delay_from_due_date' AS column_name, CAST(count(x) AS BIGINT) AS n, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min, max(x) AS max
  FROM (SELECT CASE WHEN isnan(Delay_from_due_date) THEN NULL ELSE Delay_from_due_date END AS x FROM silver_profile)
UNION ALL
SELECT 'profile' AS table_name, 'Num_of_Delayed_Payment' AS column_name, CAST(count(x) AS BIGINT) AS n, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min, max(x) AS max
  FROM (SELECT CASE WHEN isnan(Num_of_Delayed_Payment) THEN NULL ELSE Num_of_Delayed_Payment END AS x FROM silver_profile)
UNION ALL
SELECT 'profile' AS table_name, 'Changed_Credit_Limit' AS column_name, CAST(count(x) AS BIGINT) AS n, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min, max(x) AS max
  FROM (SELECT CASE WHEN isnan(Changed_Credit_Limit) THEN NULL ELSE Changed_Credit_Limit END AS x FROM silver_profile)
UNION ALL
SELECT 'profile' AS table_name, 'Num_Credit_Inquiries' AS column_name, CAST(count(x) AS BIGINT) AS n, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min, max(x) AS max
  FROM (SELECT CASE WHEN isnan(Num_Credit_Inquiries) THEN NULL ELSE Num_Credit_Inquiries END AS x FROM silver_profile)
UNION ALL
SELECT 'profile' AS table_name, 'Outstanding_Debt' AS column_name, CAST(count(x) AS BIGINT) AS n, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min, max(x) AS max
  FROM (SELECT CASE WHEN isnan(Outstanding_Debt) THEN NULL ELSE Outstanding_Debt END AS x FROM silver_profile)
UNION ALL
SELECT 'profile' AS table_name, 'Credit_Utilization_Ratio' AS column_name, CAST(count(x) AS BIGINT) AS n, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min, max(x) AS max
  FROM (SELECT CASE WHEN isnan(Credit_Utilization_Ratio) THEN NULL ELSE Credit_Utilization_Ratio END AS x FROM silver_profile)
UNION ALL
SELECT 'profile' AS table_name, 'Total_EMI_per_month' AS column_name, CAST(count(x) AS BIGINT) AS n, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min, max(x) AS max
  FROM (SELECT CASE WHEN isnan(Total_EMI_per_month) THEN NULL ELSE Total_EMI_per_month END AS x FROM silver_profile)
UNION ALL
SELECT 'profile' AS table_name, 'Amount_invested_monthly' AS column_name, CAST(count(x) AS BIGINT) AS n, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min, max(x) AS max
  FROM (SELECT CASE WHEN isnan(Amount_invested_monthly) THEN NULL ELSE Amount_invested_monthly END AS x FROM silver_profile)
UNION ALL
SELECT 'profile' AS table_name, 'Monthly_Balance' AS column_name, CAST(count(x) AS BIGINT) AS n, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min, max(x) AS max
  FROM (SELECT CASE WHEN isnan(Monthly_Balance) THEN NULL ELSE Monthly_Balance END AS x FROM silver_profile)
UNION ALL
SELECT 'clickstream' AS table_name, 'fe_1' AS column_name, CAST(count(x) AS BIGINT) AS n, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min, max(x) AS max
  FROM (SELECT CASE WHEN isnan(fe_1) THEN NULL ELSE fe_1 END AS x FROM silver_clicks)
UNION ALL
SELECT 'clickstream' AS table_name, 'fe_2' AS column_name, CAST(count(x) AS BIGINT) AS n, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min, max(x) AS max
  FROM (SELECT CASE WHEN isnan(fe_2) THEN NULL ELSE fe_2 END AS x FROM silver_clicks)
UNION ALL
SELECT 'clickstream' AS table_name, 'fe_3' AS column_name, CAST(count(x) AS BIGINT) AS n, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min, max(x) AS max
  FROM (SELECT CASE WHEN isnan(fe_3) THEN NULL ELSE fe_3 END AS x FROM silver_clicks)
UNION ALL
SELECT 'clickstream' AS table_name, 'fe_4' AS column_name, CAST(count(x) AS BIGINT) AS n, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min, max(x) AS max
  FROM (SELECT CASE WHEN isnan(fe_4) THEN NULL ELSE fe_4 END AS x FROM silver_clicks)
UNION ALL
SELECT 'clickstream' AS table_name, 'fe_5' AS column_name, CAST(count(x) AS BIGINT) AS n, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min, max(x) AS max
  FROM (SELECT CASE WHEN isnan(fe_5) THEN NULL ELSE fe_5 END AS x FROM silver_clicks)
UNION ALL
SELECT 'clickstream' AS table_name, 'fe_6' AS column_name, CAST(count(x) AS BIGINT) AS n, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min, max(x) AS max
  FROM (SELECT CASE WHEN isnan(fe_6) THEN NULL ELSE fe_6 END AS x FROM silver_clicks)
UNION ALL
SELECT 'clickstream' AS table_name, 'fe_7' AS column_name, CAST(count(x) AS BIGINT) AS n, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min, max(x) AS max
  FROM (SELECT CASE WHEN isnan(fe_7) THEN NULL ELSE fe_7 END AS x FROM silver_clicks)
UNION ALL
SELECT 'clickstream' AS table_name, 'fe_8' AS column_name, CAST(count(x) AS BIGINT) AS n, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min, max(x) AS max
  FROM (SELECT CASE WHEN isnan(fe_8) THEN NULL ELSE fe_8 END AS x FROM silver_clicks)
UNION ALL
SELECT 'clickstream' AS table_name, 'fe_9' AS column_name, CAST(count(x) AS BIGINT) AS n, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min, max(x) AS max
  FROM (SELECT CASE WHEN isnan(fe_9) THEN NULL ELSE fe_9 END AS x FROM silver_clicks)
UNION ALL
SELECT 'clickstream' AS table_name, 'fe_10' AS column_name, CAST(count(x) AS BIGINT) AS n, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min, max(x) AS max
  FROM (SELECT CASE WHEN isnan(fe_10) THEN NULL ELSE fe_10 END AS x FROM silver_clicks)
UNION ALL
SELECT 'clickstream' AS table_name, 'fe_11' AS column_name, CAST(count(x) AS BIGINT) AS n, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min, max(x) AS max
  FROM (SELECT CASE WHEN isnan(fe_11) THEN NULL ELSE fe_11 END AS x FROM silver_clicks)
UNION ALL
SELECT 'clickstream' AS table_name, 'fe_12' AS column_name, CAST(count(x) AS BIGINT) AS n, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min, max(x) AS max
  FROM (SELECT CASE WHEN isnan(fe_12) THEN NULL ELSE fe_12 END AS x FROM silver_clicks)
UNION ALL
SELECT 'clickstream' AS table_name, 'fe_13' AS column_name, CAST(count(x) AS BIGINT) AS n, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min, max(x) AS max
  FROM (SELECT CASE WHEN isnan(fe_13) THEN NULL ELSE fe_13 END AS x FROM silver_clicks)
UNION ALL
SELECT 'clickstream' AS table_name, 'fe_14' AS column_name, CAST(count(x) AS BIGINT) AS n, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min, max(x) AS max
  FROM (SELECT CASE WHEN isnan(fe_14) THEN NULL ELSE fe_14 END AS x FROM silver_clicks)
UNION ALL
SELECT 'clickstream' AS table_name, 'fe_15' AS column_name, CAST(count(x) AS BIGINT) AS n, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min, max(x) AS max
  FROM (SELECT CASE WHEN isnan(fe_15) THEN NULL ELSE fe_15 END AS x FROM silver_clicks)
UNION ALL
SELECT 'clickstream' AS table_name, 'fe_16' AS column_name, CAST(count(x) AS BIGINT) AS n, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min, max(x) AS max
  FROM (SELECT CASE WHEN isnan(fe_16) THEN NULL ELSE fe_16 END AS x FROM silver_clicks)
UNION ALL
SELECT 'clickstream' AS table_name, 'fe_17' AS column_name, CAST(count(x) AS BIGINT) AS n, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min, max(x) AS max
  FROM (SELECT CASE WHEN isnan(fe_17) THEN NULL ELSE fe_17 END AS x FROM silver_clicks)
UNION ALL
SELECT 'clickstream' AS table_name, 'fe_18' AS column_name, CAST(count(x) AS BIGINT) AS n, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min, max(x) AS max
  FROM (SELECT CASE WHEN isnan(fe_18) THEN NULL ELSE fe_18 END AS x FROM silver_clicks)
UNION ALL
SELECT 'clickstream' AS table_name, 'fe_19' AS column_name, CAST(count(x) AS BIGINT) AS n, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min, max(x) AS max
  FROM (SELECT CASE WHEN isnan(fe_19) THEN NULL ELSE fe_19 END AS x FROM silver_clicks)
UNION ALL
SELECT 'clickstream' AS table_name, 'fe_20' AS column_name, CAST(count(x) AS BIGINT) AS n, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min, max(x) AS max
  FROM (SELECT CASE WHEN isnan(fe_20) THEN NULL ELSE fe_20 END AS x FROM silver_clicks)
