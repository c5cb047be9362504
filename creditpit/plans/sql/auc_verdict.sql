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
    WHERE Customer_ID IS NOT NULL AND snapshot_date IS NOT NULL) d WHERE rn = 1),
rolled AS (
  SELECT Customer_ID, snapshot_date, sum(fe_1) OVER w AS fe_1_sum_90d, avg(fe_1) OVER w AS fe_1_avg_90d, sum(fe_2) OVER w AS fe_2_sum_90d, avg(fe_2) OVER w AS fe_2_avg_90d, sum(fe_3) OVER w AS fe_3_sum_90d, avg(fe_3) OVER w AS fe_3_avg_90d, sum(fe_4) OVER w AS fe_4_sum_90d, avg(fe_4) OVER w AS fe_4_avg_90d, sum(fe_5) OVER w AS fe_5_sum_90d, avg(fe_5) OVER w AS fe_5_avg_90d, sum(fe_6) OVER w AS fe_6_sum_90d, avg(fe_6) OVER w AS fe_6_avg_90d, sum(fe_7) OVER w AS fe_7_sum_90d, avg(fe_7) OVER w AS fe_7_avg_90d, sum(fe_8) OVER w AS fe_8_sum_90d, avg(fe_8) OVER w AS fe_8_avg_90d, sum(fe_9) OVER w AS fe_9_sum_90d, avg(fe_9) OVER w AS fe_9_avg_90d, sum(fe_10) OVER w AS fe_10_sum_90d, avg(fe_10) OVER w AS fe_10_avg_90d, sum(fe_11) OVER w AS fe_11_sum_90d, avg(fe_11) OVER w AS fe_11_avg_90d, sum(fe_12) OVER w AS fe_12_sum_90d, avg(fe_12) OVER w AS fe_12_avg_90d, sum(fe_13) OVER w AS fe_13_sum_90d, avg(fe_13) OVER w AS fe_13_avg_90d, sum(fe_14) OVER w AS fe_14_sum_90d, avg(fe_14) OVER w AS fe_14_avg_90d, sum(fe_15) OVER w AS fe_15_sum_90d, avg(fe_15) OVER w AS fe_15_avg_90d, sum(fe_16) OVER w AS fe_16_sum_90d, avg(fe_16) OVER w AS fe_16_avg_90d, sum(fe_17) OVER w AS fe_17_sum_90d, avg(fe_17) OVER w AS fe_17_avg_90d, sum(fe_18) OVER w AS fe_18_sum_90d, avg(fe_18) OVER w AS fe_18_avg_90d, sum(fe_19) OVER w AS fe_19_sum_90d, avg(fe_19) OVER w AS fe_19_avg_90d, sum(fe_20) OVER w AS fe_20_sum_90d, avg(fe_20) OVER w AS fe_20_avg_90d
  FROM silver_clicks
  WINDOW w AS (PARTITION BY Customer_ID ORDER BY snapshot_date RANGE BETWEEN INTERVAL 90 DAYS PRECEDING AND CURRENT ROW)),
keys AS (SELECT DISTINCT Customer_ID, snapshot_date FROM silver_loans),
timeline AS (SELECT Customer_ID, snapshot_date FROM keys UNION SELECT Customer_ID, snapshot_date FROM silver_profile),
anch AS (SELECT r.* FROM rolled r SEMI JOIN timeline t USING (Customer_ID, snapshot_date)),
u AS (SELECT Customer_ID, snapshot_date, 1 AS tag, NULL AS Name, NULL AS Age, NULL AS SSN, NULL AS Occupation, NULL AS Annual_Income, NULL AS Monthly_Inhand_Salary, NULL AS Num_Bank_Accounts, NULL AS Num_Credit_Card, NULL AS Interest_Rate, NULL AS Num_of_Loan, NULL AS Delay_from_due_date, NULL AS Num_of_Delayed_Payment, NULL AS Changed_Credit_Limit, NULL AS Num_Credit_Inquiries, NULL AS Outstanding_Debt, NULL AS Credit_Utilization_Ratio, NULL AS Total_EMI_per_month, NULL AS Amount_invested_monthly, NULL AS Monthly_Balance, NULL AS Loan_Purposes, NULL AS Credit_Mix, NULL AS fe_1_sum_90d, NULL AS fe_1_avg_90d, NULL AS fe_2_sum_90d, NULL AS fe_2_avg_90d, NULL AS fe_3_sum_90d, NULL AS fe_3_avg_90d, NULL AS fe_4_sum_90d, NULL AS fe_4_avg_90d, NULL AS fe_5_sum_90d, NULL AS fe_5_avg_90d, NULL AS fe_6_sum_90d, NULL AS fe_6_avg_90d, NULL AS fe_7_sum_90d, NULL AS fe_7_avg_90d, NULL AS fe_8_sum_90d, NULL AS fe_8_avg_90d, NULL AS fe_9_sum_90d, NULL AS fe_9_avg_90d, NULL AS fe_10_sum_90d, NULL AS fe_10_avg_90d, NULL AS fe_11_sum_90d, NULL AS fe_11_avg_90d, NULL AS fe_12_sum_90d, NULL AS fe_12_avg_90d, NULL AS fe_13_sum_90d, NULL AS fe_13_avg_90d, NULL AS fe_14_sum_90d, NULL AS fe_14_avg_90d, NULL AS fe_15_sum_90d, NULL AS fe_15_avg_90d, NULL AS fe_16_sum_90d, NULL AS fe_16_avg_90d, NULL AS fe_17_sum_90d, NULL AS fe_17_avg_90d, NULL AS fe_18_sum_90d, NULL AS fe_18_avg_90d, NULL AS fe_19_sum_90d, NULL AS fe_19_avg_90d, NULL AS fe_20_sum_90d, NULL AS fe_20_avg_90d FROM keys
      UNION ALL SELECT Customer_ID, snapshot_date, 0, Name, Age, SSN, Occupation, Annual_Income, Monthly_Inhand_Salary, Num_Bank_Accounts, Num_Credit_Card, Interest_Rate, Num_of_Loan, Delay_from_due_date, Num_of_Delayed_Payment, Changed_Credit_Limit, Num_Credit_Inquiries, Outstanding_Debt, Credit_Utilization_Ratio, Total_EMI_per_month, Amount_invested_monthly, Monthly_Balance, Loan_Purposes, Credit_Mix, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL FROM silver_profile
      UNION ALL SELECT Customer_ID, snapshot_date, 0, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, fe_1_sum_90d, fe_1_avg_90d, fe_2_sum_90d, fe_2_avg_90d, fe_3_sum_90d, fe_3_avg_90d, fe_4_sum_90d, fe_4_avg_90d, fe_5_sum_90d, fe_5_avg_90d, fe_6_sum_90d, fe_6_avg_90d, fe_7_sum_90d, fe_7_avg_90d, fe_8_sum_90d, fe_8_avg_90d, fe_9_sum_90d, fe_9_avg_90d, fe_10_sum_90d, fe_10_avg_90d, fe_11_sum_90d, fe_11_avg_90d, fe_12_sum_90d, fe_12_avg_90d, fe_13_sum_90d, fe_13_avg_90d, fe_14_sum_90d, fe_14_avg_90d, fe_15_sum_90d, fe_15_avg_90d, fe_16_sum_90d, fe_16_avg_90d, fe_17_sum_90d, fe_17_avg_90d, fe_18_sum_90d, fe_18_avg_90d, fe_19_sum_90d, fe_19_avg_90d, fe_20_sum_90d, fe_20_avg_90d FROM anch),
filled AS (SELECT Customer_ID, snapshot_date, tag, last_value(Name IGNORE NULLS) OVER w AS Name, last_value(Age IGNORE NULLS) OVER w AS Age, last_value(SSN IGNORE NULLS) OVER w AS SSN, last_value(Occupation IGNORE NULLS) OVER w AS Occupation, last_value(Annual_Income IGNORE NULLS) OVER w AS Annual_Income, last_value(Monthly_Inhand_Salary IGNORE NULLS) OVER w AS Monthly_Inhand_Salary, last_value(Num_Bank_Accounts IGNORE NULLS) OVER w AS Num_Bank_Accounts, last_value(Num_Credit_Card IGNORE NULLS) OVER w AS Num_Credit_Card, last_value(Interest_Rate IGNORE NULLS) OVER w AS Interest_Rate, last_value(Num_of_Loan IGNORE NULLS) OVER w AS Num_of_Loan, last_value(Delay_from_due_date IGNORE NULLS) OVER w AS Delay_from_due_date, last_value(Num_of_Delayed_Payment IGNORE NULLS) OVER w AS Num_of_Delayed_Payment, last_value(Changed_Credit_Limit IGNORE NULLS) OVER w AS Changed_Credit_Limit, last_value(Num_Credit_Inquiries IGNORE NULLS) OVER w AS Num_Credit_Inquiries, last_value(Outstanding_Debt IGNORE NULLS) OVER w AS Outstanding_Debt, last_value(Credit_Utilization_Ratio IGNORE NULLS) OVER w AS Credit_Utilization_Ratio, last_value(Total_EMI_per_month IGNORE NULLS) OVER w AS Total_EMI_per_month, last_value(Amount_invested_monthly IGNORE NULLS) OVER w AS Amount_invested_monthly, last_value(Monthly_Balance IGNORE NULLS) OVER w AS Monthly_Balance, last_value(Loan_Purposes IGNORE NULLS) OVER w AS Loan_Purposes, last_value(Credit_Mix IGNORE NULLS) OVER w AS Credit_Mix, last_value(fe_1_sum_90d IGNORE NULLS) OVER w AS fe_1_sum_90d, last_value(fe_1_avg_90d IGNORE NULLS) OVER w AS fe_1_avg_90d, last_value(fe_2_sum_90d IGNORE NULLS) OVER w AS fe_2_sum_90d, last_value(fe_2_avg_90d IGNORE NULLS) OVER w AS fe_2_avg_90d, last_value(fe_3_sum_90d IGNORE NULLS) OVER w AS fe_3_sum_90d, last_value(fe_3_avg_90d IGNORE NULLS) OVER w AS fe_3_avg_90d, last_value(fe_4_sum_90d IGNORE NULLS) OVER w AS fe_4_sum_90d, last_value(fe_4_avg_90d IGNORE NULLS) OVER w AS fe_4_avg_90d, last_value(fe_5_sum_90d IGNORE NULLS) OVER w AS fe_5_sum_90d, last_value(fe_5_avg_90d IGNORE NULLS) OVER w AS fe_5_avg_90d, last_value(fe_6_sum_90d IGNORE NULLS) OVER w AS fe_6_sum_90d, last_value(fe_6_avg_90d IGNORE NULLS) OVER w AS fe_6_avg_90d, last_value(fe_7_sum_90d IGNORE NULLS) OVER w AS fe_7_sum_90d, last_value(fe_7_avg_90d IGNORE NULLS) OVER w AS fe_7_avg_90d, last_value(fe_8_sum_90d IGNORE NULLS) OVER w AS fe_8_sum_90d, last_value(fe_8_avg_90d IGNORE NULLS) OVER w AS fe_8_avg_90d, last_value(fe_9_sum_90d IGNORE NULLS) OVER w AS fe_9_sum_90d, last_value(fe_9_avg_90d IGNORE NULLS) OVER w AS fe_9_avg_90d, last_value(fe_10_sum_90d IGNORE NULLS) OVER w AS fe_10_sum_90d, last_value(fe_10_avg_90d IGNORE NULLS) OVER w AS fe_10_avg_90d, last_value(fe_11_sum_90d IGNORE NULLS) OVER w AS fe_11_sum_90d, last_value(fe_11_avg_90d IGNORE NULLS) OVER w AS fe_11_avg_90d, last_value(fe_12_sum_90d IGNORE NULLS) OVER w AS fe_12_sum_90d, last_value(fe_12_avg_90d IGNORE NULLS) OVER w AS fe_12_avg_90d, last_value(fe_13_sum_90d IGNORE NULLS) OVER w AS fe_13_sum_90d, last_value(fe_13_avg_90d IGNORE NULLS) OVER w AS fe_13_avg_90d, last_value(fe_14_sum_90d IGNORE NULLS) OVER w AS fe_14_sum_90d, last_value(fe_14_avg_90d IGNORE NULLS) OVER w AS fe_14_avg_90d, last_value(fe_15_sum_90d IGNORE NULLS) OVER w AS fe_15_sum_90d, last_value(fe_15_avg_90d IGNORE NULLS) OVER w AS fe_15_avg_90d, last_value(fe_16_sum_90d IGNORE NULLS) OVER w AS fe_16_sum_90d, last_value(fe_16_avg_90d IGNORE NULLS) OVER w AS fe_16_avg_90d, last_value(fe_17_sum_90d IGNORE NULLS) OVER w AS fe_17_sum_90d, last_value(fe_17_avg_90d IGNORE NULLS) OVER w AS fe_17_avg_90d, last_value(fe_18_sum_90d IGNORE NULLS) OVER w AS fe_18_sum_90d, last_value(fe_18_avg_90d IGNORE NULLS) OVER w AS fe_18_avg_90d, last_value(fe_19_sum_90d IGNORE NULLS) OVER w AS fe_19_sum_90d, last_value(fe_19_avg_90d IGNORE NULLS) OVER w AS fe_19_avg_90d, last_value(fe_20_sum_90d IGNORE NULLS) OVER w AS fe_20_sum_90d, last_value(fe_20_avg_90d IGNORE NULLS) OVER w AS fe_20_avg_90d FROM u
  WINDOW w AS (PARTITION BY Customer_ID ORDER BY snapshot_date, tag ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
gold AS (
  SELECT l.Customer_ID, l.snapshot_date, l.loan_id, l.loan_start_date, l.tenure, l.installment_num, l.loan_amt, l.due_amt, l.paid_amt, l.overdue_amt, l.balance,
         f.Name, f.Age, f.SSN, f.Occupation, f.Annual_Income, f.Monthly_Inhand_Salary, f.Num_Bank_Accounts, f.Num_Credit_Card, f.Interest_Rate, f.Num_of_Loan, f.Delay_from_due_date, f.Num_of_Delayed_Payment, f.Changed_Credit_Limit, f.Num_Credit_Inquiries, f.Outstanding_Debt, f.Credit_Utilization_Ratio, f.Total_EMI_per_month, f.Amount_invested_monthly, f.Monthly_Balance, f.Loan_Purposes, f.Credit_Mix, f.Outstanding_Debt / (f.Annual_Income + 1) AS Debt_to_Income,
         CASE WHEN f.fe_1_sum_90d IS NULL OR isnan(f.fe_1_sum_90d) THEN 0.0 ELSE f.fe_1_sum_90d END AS fe_1_sum_90d, CASE WHEN f.fe_1_avg_90d IS NULL OR isnan(f.fe_1_avg_90d) THEN 0.0 ELSE f.fe_1_avg_90d END AS fe_1_avg_90d, CASE WHEN f.fe_2_sum_90d IS NULL OR isnan(f.fe_2_sum_90d) THEN 0.0 ELSE f.fe_2_sum_90d END AS fe_2_sum_90d, CASE WHEN f.fe_2_avg_90d IS NULL OR isnan(f.fe_2_avg_90d) THEN 0.0 ELSE f.fe_2_avg_90d END AS fe_2_avg_90d, CASE WHEN f.fe_3_sum_90d IS NULL OR isnan(f.fe_3_sum_90d) THEN 0.0 ELSE f.fe_3_sum_90d END AS fe_3_sum_90d, CASE WHEN f.fe_3_avg_90d IS NULL OR isnan(f.fe_3_avg_90d) THEN 0.0 ELSE f.fe_3_avg_90d END AS fe_3_avg_90d, CASE WHEN f.fe_4_sum_90d IS NULL OR isnan(f.fe_4_sum_90d) THEN 0.0 ELSE f.fe_4_sum_90d END AS fe_4_sum_90d, CASE WHEN f.fe_4_avg_90d IS NULL OR isnan(f.fe_4_avg_90d) THEN 0.0 ELSE f.fe_4_avg_90d END AS fe_4_avg_90d, CASE WHEN f.fe_5_sum_90d IS NULL OR isnan(f.fe_5_sum_90d) THEN 0.0 ELSE f.fe_5_sum_90d END AS fe_5_sum_90d, CASE WHEN f.fe_5_avg_90d IS NULL OR isnan(f.fe_5_avg_90d) THEN 0.0 ELSE f.fe_5_avg_90d END AS fe_5_avg_90d, CASE WHEN f.fe_6_sum_90d IS NULL OR isnan(f.fe_6_sum_90d) THEN 0.0 ELSE f.fe_6_sum_90d END AS fe_6_sum_90d, CASE WHEN f.fe_6_avg_90d IS NULL OR isnan(f.fe_6_avg_90d) THEN 0.0 ELSE f.fe_6_avg_90d END AS fe_6_avg_90d, CASE WHEN f.fe_7_sum_90d IS NULL OR isnan(f.fe_7_sum_90d) THEN 0.0 ELSE f.fe_7_sum_90d END AS fe_7_sum_90d, CASE WHEN f.fe_7_avg_90d IS NULL OR isnan(f.fe_7_avg_90d) THEN 0.0 ELSE f.fe_7_avg_90d END AS fe_7_avg_90d, CASE WHEN f.fe_8_sum_90d IS NULL OR isnan(f.fe_8_sum_90d) THEN 0.0 ELSE f.fe_8_sum_90d END AS fe_8_sum_90d, CASE WHEN f.fe_8_avg_90d IS NULL OR isnan(f.fe_8_avg_90d) THEN 0.0 ELSE f.fe_8_avg_90d END AS fe_8_avg_90d, CASE WHEN f.fe_9_sum_90d IS NULL OR isnan(f.fe_9_sum_90d) THEN 0.0 ELSE f.fe_9_sum_90d END AS fe_9_sum_90d, CASE WHEN f.fe_9_avg_90d IS NULL OR isnan(f.fe_9_avg_90d) THEN 0.0 ELSE f.fe_9_avg_90d END AS fe_9_avg_90d, CASE WHEN f.fe_10_sum_90d IS NULL OR isnan(f.fe_10_sum_90d) THEN 0.0 ELSE f.fe_10_sum_90d END AS fe_10_sum_90d, CASE WHEN f.fe_10_avg_90d IS NULL OR isnan(f.fe_10_avg_90d) THEN 0.0 ELSE f.fe_10_avg_90d END AS fe_10_avg_90d, CASE WHEN f.fe_11_sum_90d IS NULL OR isnan(f.fe_11_sum_90d) THEN 0.0 ELSE f.fe_11_sum_90d END AS fe_11_sum_90d, CASE WHEN f.fe_11_avg_90d IS NULL OR isnan(f.fe_11_avg_90d) THEN 0.0 ELSE f.fe_11_avg_90d END AS fe_11_avg_90d, CASE WHEN f.fe_12_sum_90d IS NULL OR isnan(f.fe_12_sum_90d) THEN 0.0 ELSE f.fe_12_sum_90d END AS fe_12_sum_90d, CASE WHEN f.fe_12_avg_90d IS NULL OR isnan(f.fe_12_avg_90d) THEN 0.0 ELSE f.fe_12_avg_90d END AS fe_12_avg_90d, CASE WHEN f.fe_13_sum_90d IS NULL OR isnan(f.fe_13_sum_90d) THEN 0.0 ELSE f.fe_13_sum_90d END AS fe_13_sum_90d, CASE WHEN f.fe_13_avg_90d IS NULL OR isnan(f.fe_13_avg_90d) THEN 0.0 ELSE f.fe_13_avg_90d END AS fe_13_avg_90d, CASE WHEN f.fe_14_sum_90d IS NULL OR isnan(f.fe_14_sum_90d) THEN 0.0 ELSE f.fe_14_sum_90d END AS fe_14_sum_90d, CASE WHEN f.fe_14_avg_90d IS NULL OR isnan(f.fe_14_avg_90d) THEN 0.0 ELSE f.fe_14_avg_90d END AS fe_14_avg_90d, CASE WHEN f.fe_15_sum_90d IS NULL OR isnan(f.fe_15_sum_90d) THEN 0.0 ELSE f.fe_15_sum_90d END AS fe_15_sum_90d, CASE WHEN f.fe_15_avg_90d IS NULL OR isnan(f.fe_15_avg_90d) THEN 0.0 ELSE f.fe_15_avg_90d END AS fe_15_avg_90d, CASE WHEN f.fe_16_sum_90d IS NULL OR isnan(f.fe_16_sum_90d) THEN 0.0 ELSE f.fe_16_sum_90d END AS fe_16_sum_90d, CASE WHEN f.fe_16_avg_90d IS NULL OR isnan(f.fe_16_avg_90d) THEN 0.0 ELSE f.fe_16_avg_90d END AS fe_16_avg_90d, CASE WHEN f.fe_17_sum_90d IS NULL OR isnan(f.fe_17_sum_90d) THEN 0.0 ELSE f.fe_17_sum_90d END AS fe_17_sum_90d, CASE WHEN f.fe_17_avg_90d IS NULL OR isnan(f.fe_17_avg_90d) THEN 0.0 ELSE f.fe_17_avg_90d END AS fe_17_avg_90d, CASE WHEN f.fe_18_sum_90d IS NULL OR isnan(f.fe_18_sum_90d) THEN 0.0 ELSE f.fe_18_sum_90d END AS fe_18_sum_90d, CASE WHEN f.fe_18_avg_90d IS NULL OR isnan(f.fe_18_avg_90d) THEN 0.0 ELSE f.fe_18_avg_90d END AS fe_18_avg_90d, CASE WHEN f.fe_19_sum_90d IS NULL OR isnan(f.fe_19_sum_90d) THEN 0.0 ELSE f.fe_19_sum_90d END AS fe_19_sum_90d, CASE WHEN f.fe_19_avg_90d IS NULL OR isnan(f.fe_19_avg_90d) THEN 0.0 ELSE f.fe_19_avg_90d END AS fe_19_avg_90d, CASE WHEN f.fe_20_sum_90d IS NULL OR isnan(f.fe_20_sum_90d) THEN 0.0 ELSE f.fe_20_sum_90d END AS fe_20_sum_90d, CASE WHEN f.fe_20_avg_90d IS NULL OR isnan(f.fe_20_avg_90d) THEN 0.0 ELSE f.fe_20_avg_90d END AS fe_20_avg_90d,
         CASE WHEN l.snapshot_date >= DATE '2025-05-01' THEN 'OOT' ELSE 'Train' END AS dataset_split
  FROM silver_loans l JOIN filled f ON f.tag = 1 AND f.Customer_ID = l.Customer_ID AND f.snapshot_date = l.snapshot_date),
typed AS (
  SELECT loan_id, Customer_ID, (CASE WHEN regexp_full_match(loan_start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(loan_start_date AS DATE) END) AS loan_start_date, (CASE WHEN (CASE WHEN regexp_full_match(tenure, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(tenure AS DOUBLE) END) > -2147483649 AND (CASE WHEN regexp_full_match(tenure, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(tenure AS DOUBLE) END) < 2147483648 THEN CAST(trunc((CASE WHEN regexp_full_match(tenure, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(tenure AS DOUBLE) END)) AS INTEGER) END) AS tenure,
         (CASE WHEN (CASE WHEN regexp_full_match(installment_num, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(installment_num AS DOUBLE) END) > -2147483649 AND (CASE WHEN regexp_full_match(installment_num, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(installment_num AS DOUBLE) END) < 2147483648 THEN CAST(trunc((CASE WHEN regexp_full_match(installment_num, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(installment_num AS DOUBLE) END)) AS INTEGER) END) AS installment_num, (CASE WHEN regexp_full_match(loan_amt, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(loan_amt AS DOUBLE) END) AS loan_amt, (CASE WHEN regexp_full_match(due_amt, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(due_amt AS DOUBLE) END) AS due_amt, (CASE WHEN regexp_full_match(paid_amt, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(paid_amt AS DOUBLE) END) AS paid_amt, (CASE WHEN regexp_full_match(overdue_amt, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(overdue_amt AS DOUBLE) END) AS overdue_amt, (CASE WHEN regexp_full_match(balance, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(balance AS DOUBLE) END) AS balance,
         (CASE WHEN regexp_full_match(snapshot_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(snapshot_date AS DATE) END) AS snapshot_date, (CASE WHEN regexp_full_match(overdue_amt, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(overdue_amt AS DECIMAL(38,6)) END) AS od, (CASE WHEN regexp_full_match(due_amt, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(due_amt AS DECIMAL(38,6)) END) AS du
  FROM loan_daily WHERE (CASE WHEN regexp_full_match(snapshot_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(snapshot_date AS DATE) END) IS NOT NULL),
approx AS (
  SELECT *, CASE WHEN du IS NULL OR du = 0 OR od IS NULL THEN NULL ELSE CAST(ceil(CAST(od AS DOUBLE) / CAST(du AS DOUBLE)) AS BIGINT) END AS q0 FROM typed),
missed AS (
  SELECT *, CASE WHEN q0 IS NULL THEN NULL
                 WHEN du > 0 AND (q0 - 1) * du >= od THEN q0 - 1
                 WHEN du < 0 AND (q0 - 1) * du <= od THEN q0 - 1
                 WHEN du > 0 AND q0 * du < od THEN q0 + 1
                 WHEN du < 0 AND q0 * du > od THEN q0 + 1
                 ELSE q0 END AS q FROM approx),
zero_filled AS (
  SELECT loan_id, Customer_ID, loan_start_date, coalesce(tenure, 0) AS tenure, coalesce(installment_num, 0) AS installment_num,
         coalesce(loan_amt, 0) AS loan_amt, coalesce(due_amt, 0) AS due_amt, coalesce(paid_amt, 0) AS paid_amt,
         coalesce(overdue_amt, 0) AS overdue_amt, coalesce(balance, 0) AS balance, snapshot_date,
         coalesce(installment_num, 0) AS mob,
         coalesce(CAST(CASE WHEN q BETWEEN -2147483648 AND 2147483647 THEN q END AS INTEGER), 0) AS installments_missed
  FROM missed),
delinquency AS (
  SELECT *, CASE WHEN installments_missed > 0 THEN CAST(snapshot_date - to_months(installments_missed) AS DATE) END AS first_missed_date
  FROM zero_filled),
delinquency_rows AS (
  SELECT loan_id, Customer_ID, loan_start_date, tenure, installment_num, loan_amt, due_amt, paid_amt, overdue_amt, balance,
         snapshot_date, mob, installments_missed, first_missed_date,
         CAST(CASE WHEN overdue_amt > 0 THEN date_diff('day', first_missed_date, snapshot_date) ELSE 0 END AS INTEGER) AS dpd
  FROM delinquency),
labels AS (
  SELECT loan_id, Customer_ID, CAST(CASE WHEN dpd >= 30 THEN 1 ELSE 0 END AS INTEGER) AS label, '30dpd_6mob' AS label_def, snapshot_date
  FROM delinquency_rows WHERE mob = 6),
training AS (SELECT g.*, b.label FROM gold g JOIN labels b ON b.Customer_ID = g.Customer_ID AND b.loan_id = g.loan_id WHERE g.installment_num = 0),
s AS (SELECT Debt_to_Income AS score, label FROM training WHERE Debt_to_Income IS NOT NULL AND NOT isnan(Debt_to_Income)),
ranked AS (SELECT score, label, rank() OVER (ORDER BY score) + (count(*) OVER (PARTITION BY score) - 1) / 2.0 AS r FROM s),
agg AS (SELECT count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg,
        sum(r) FILTER (WHERE label = 1) AS rsum FROM ranked),
auc AS (SELECT CASE WHEN pos > 0 AND neg > 0 THEN (rsum - pos * (pos + 1) / 2.0) / (pos * neg) END AS auc, pos, neg FROM agg)
SELECT CAST(auc AS DOUBLE) AS auc, CASE WHEN auc IS NULL THEN NULL WHEN auc > 0.99 THEN 'possible_leakage' WHEN auc < 0.5 THEN 'worse_than_random' ELSE 'normal' END AS verdict FROM auc
