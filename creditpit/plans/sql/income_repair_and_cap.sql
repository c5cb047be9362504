WITH fin_scrubbed AS (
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
         Delay_from_due_date, Num_of_Delayed_Payment, Changed_Credit_Limit, Num_Credit_Inquiries, Outstanding_Debt, Credit_Utilization_Ratio, Total_EMI_per_month, Amount_invested_monthly, Monthly_Balance, Loan_Purposes, Credit_Mix FROM fin_scrubbed)
SELECT Customer_ID, snapshot_date, Annual_Income AS income_raw, (SELECT cap FROM fin_stats) AS income_cap,
  CASE WHEN Annual_Income IS NULL OR Annual_Income < 0 THEN 0.0 WHEN Annual_Income > (SELECT cap FROM fin_stats) THEN (SELECT cap FROM fin_stats)
       ELSE Annual_Income END AS Annual_Income
FROM fin_scrubbed
