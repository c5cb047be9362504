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
keys AS (SELECT DISTINCT Customer_ID, snapshot_date FROM silver_loans),
u AS (
  SELECT Customer_ID, snapshot_date, 1 AS tag, NULL AS Name, NULL AS Age, NULL AS SSN, NULL AS Occupation, NULL AS Annual_Income, NULL AS Monthly_Inhand_Salary, NULL AS Num_Bank_Accounts, NULL AS Num_Credit_Card, NULL AS Interest_Rate, NULL AS Num_of_Loan, NULL AS Delay_from_due_date, NULL AS Num_of_Delayed_Payment, NULL AS Changed_Credit_Limit, NULL AS Num_Credit_Inquiries, NULL AS Outstanding_Debt, NULL AS Credit_Utilization_Ratio, NULL AS Total_EMI_per_month, NULL AS Amount_invested_monthly, NULL AS Monthly_Balance, NULL AS Loan_Purposes, NULL AS Credit_Mix FROM keys
  UNION ALL SELECT Customer_ID, snapshot_date, 0 AS tag, Name, Age, SSN, Occupation, Annual_Income, Monthly_Inhand_Salary, Num_Bank_Accounts, Num_Credit_Card, Interest_Rate, Num_of_Loan, Delay_from_due_date, Num_of_Delayed_Payment, Changed_Credit_Limit, Num_Credit_Inquiries, Outstanding_Debt, Credit_Utilization_Ratio, Total_EMI_per_month, Amount_invested_monthly, Monthly_Balance, Loan_Purposes, Credit_Mix FROM silver_profile),
filled AS (
  SELECT Customer_ID, snapshot_date, tag, last_value(Name IGNORE NULLS) OVER w AS Name, last_value(Age IGNORE NULLS) OVER w AS Age, last_value(SSN IGNORE NULLS) OVER w AS SSN, last_value(Occupation IGNORE NULLS) OVER w AS Occupation, last_value(Annual_Income IGNORE NULLS) OVER w AS Annual_Income, last_value(Monthly_Inhand_Salary IGNORE NULLS) OVER w AS Monthly_Inhand_Salary, last_value(Num_Bank_Accounts IGNORE NULLS) OVER w AS Num_Bank_Accounts, last_value(Num_Credit_Card IGNORE NULLS) OVER w AS Num_Credit_Card, last_value(Interest_Rate IGNORE NULLS) OVER w AS Interest_Rate, last_value(Num_of_Loan IGNORE NULLS) OVER w AS Num_of_Loan, last_value(Delay_from_due_date IGNORE NULLS) OVER w AS Delay_from_due_date, last_value(Num_of_Delayed_Payment IGNORE NULLS) OVER w AS Num_of_Delayed_Payment, last_value(Changed_Credit_Limit IGNORE NULLS) OVER w AS Changed_Credit_Limit, last_value(Num_Credit_Inquiries IGNORE NULLS) OVER w AS Num_Credit_Inquiries, last_value(Outstanding_Debt IGNORE NULLS) OVER w AS Outstanding_Debt, last_value(Credit_Utilization_Ratio IGNORE NULLS) OVER w AS Credit_Utilization_Ratio, last_value(Total_EMI_per_month IGNORE NULLS) OVER w AS Total_EMI_per_month, last_value(Amount_invested_monthly IGNORE NULLS) OVER w AS Amount_invested_monthly, last_value(Monthly_Balance IGNORE NULLS) OVER w AS Monthly_Balance, last_value(Loan_Purposes IGNORE NULLS) OVER w AS Loan_Purposes, last_value(Credit_Mix IGNORE NULLS) OVER w AS Credit_Mix FROM u
  WINDOW w AS (PARTITION BY Customer_ID ORDER BY snapshot_date, tag ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT l.Customer_ID, l.snapshot_date, l.loan_id, f.Name, f.Age, f.SSN, f.Occupation, f.Annual_Income, f.Monthly_Inhand_Salary, f.Num_Bank_Accounts, f.Num_Credit_Card, f.Interest_Rate, f.Num_of_Loan, f.Delay_from_due_date, f.Num_of_Delayed_Payment, f.Changed_Credit_Limit, f.Num_Credit_Inquiries, f.Outstanding_Debt, f.Credit_Utilization_Ratio, f.Total_EMI_per_month, f.Amount_invested_monthly, f.Monthly_Balance, f.Loan_Purposes, f.Credit_Mix
FROM silver_loans l JOIN filled f ON f.tag = 1 AND f.Customer_ID = l.Customer_ID AND f.snapshot_date = l.snapshot_date
