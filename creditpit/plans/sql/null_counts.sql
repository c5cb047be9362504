SELECT 'loan_daily' AS table_name, 'loan_id' AS column_name, CAST(count(*) - count(loan_id) AS BIGINT) AS nulls, CAST(count(*) AS BIGINT) AS rows FROM loan_daily
UNION ALL
SELECT 'loan_daily' AS table_name, 'Customer_ID' AS column_name, CAST(count(*) - count(Customer_ID) AS BIGINT) AS nulls, CAST(count(*) AS BIGINT) AS rows FROM loan_daily
UNION ALL
SELECT 'loan_daily' AS table_name, 'loan_start_date' AS column_name, CAST(count(*) - count(loan_start_date) AS BIGINT) AS nulls, CAST(count(*) AS BIGINT) AS rows FROM loan_daily
UNION ALL
SELECT 'loan_daily' AS table_name, 'tenure' AS column_name, CAST(count(*) - count(tenure) AS BIGINT) AS nulls, CAST(count(*) AS BIGINT) AS rows FROM loan_daily
UNION ALL
SELECT 'loan_daily' AS table_name, 'installment_num' AS column_name, CAST(count(*) - count(installment_num) AS BIGINT) AS nulls, CAST(count(*) AS BIGINT) AS rows FROM loan_daily
UNION ALL
SELECT 'loan_daily' AS table_name, 'loan_amt' AS column_name, CAST(count(*) - count(loan_amt) AS BIGINT) AS nulls, CAST(count(*) AS BIGINT) AS rows FROM loan_daily
UNION ALL
SELECT 'loan_daily' AS table_name, 'due_amt' AS column_name, CAST(count(*) - count(due_amt) AS BIGINT) AS nulls, CAST(count(*) AS BIGINT) AS rows FROM loan_daily
UNION ALL
SELECT 'loan_daily' AS table_name, 'paid_amt' AS column_name, CAST(count(*) - count(paid_amt) AS BIGINT) AS nulls, CAST(count(*) AS BIGINT) AS rows FROM loan_daily
UNION ALL
SELECT 'loan_daily' AS table_name, 'overdue_amt' AS column_name, CAST(count(*) - count(overdue_amt) AS BIGINT) AS nulls, CAST(count(*) AS BIGINT) AS rows FROM loan_daily
UNION ALL
SELECT 'loan_daily' AS table_name, 'balance' AS column_name, CAST(count(*) - count(balance) AS BIGINT) AS nulls, CAST(count(*) AS BIGINT) AS rows FROM loan_daily
UNION ALL
SELECT 'loan_daily' AS table_name, 'snapshot_date' AS column_name, CAST(count(*) - count(snapshot_date) AS BIGINT) AS nulls, CAST(count(*) AS BIGINT) AS rows FROM loan_daily
UNION ALL
SELECT 'customer_attributes' AS table_name, 'Customer_ID' AS column_name, CAST(count(*) - count(Customer_ID) AS BIGINT) AS nulls, CAST(count(*) AS BIGINT) AS rows FROM customer_attributes
UNION ALL
SELECT 'customer_attributes' AS table_name, 'Name' AS column_name, CAST(count(*) - count(Name) AS BIGINT) AS nulls, CAST(count(*) AS BIGINT) AS rows FROM customer_attributes
UNION ALL
SELECT 'customer_attributes' AS table_name, 'Age' AS column_name, CAST(count(*) - count(Age) AS BIGINT) AS nulls, CAST(count(*) AS BIGINT) AS rows FROM customer_attributes
UNION ALL
SELECT 'customer_attributes' AS table_name, 'SSN' AS column_name, CAST(count(*) - count(SSN) AS BIGINT) AS nulls, CAST(count(*) AS BIGINT) AS rows FROM customer_attributes
UNION ALL
SELECT 'customer_attributes' AS table_name, 'Occupation' AS column_name, CAST(count(*) - count(Occupation) AS BIGINT) AS nulls, CAST(count(*) AS BIGINT) AS rows FROM customer_attributes
UNION ALL
SELECT 'customer_attributes' AS table_name, 'snapshot_date' AS column_name, CAST(count(*) - count(snapshot_date) AS BIGINT) AS nulls, CAST(count(*) AS BIGINT) AS rows FROM customer_attributes
UNION ALL
SELECT 'customer_financials' AS table_name, 'Customer_ID' AS column_name, CAST(count(*) - count(Customer_ID) AS BIGINT) AS nulls, CAST(count(*) AS BIGINT) AS rows FROM customer_financials
UNION ALL
SELECT 'customer_financials' AS table_name, 'Annual_Income' AS column_name, CAST(count(*) - count(Annual_Income) AS BIGINT) AS nulls, CAST(count(*) AS BIGINT) AS rows FROM customer_financials
UNION ALL
SELECT 'customer_financials' AS table_name, 'Monthly_Inhand_Salary' AS column_name, CAST(count(*) - count(Monthly_Inhand_Salary) AS BIGINT) AS nulls, CAST(count(*) AS BIGINT) AS rows FROM customer_financials
UNION ALL
SELECT 'customer_financials' AS table_name, 'Num_Bank_Accounts' AS column_name, CAST(count(*) - count(Num_Bank_Accounts) AS BIGINT) AS nulls, CAST(count(*) AS BIGINT) AS rows FROM customer_financials
UNION ALL
SELECT 'customer_financials' AS table_name, 'Num_Credit_Card' AS column_name, CAST(count(*) - count(Num_Credit_Card) AS BIGINT) AS nulls, CAST(count(*) AS BIGINT) AS rows FROM customer_financials
UNION ALL
SELECT 'customer_financials' AS table_name, 'Interest_Rate' AS column_name, CAST(count(*) - count(Interest_Rate) AS BIGINT) AS nulls, CAST(count(*) AS BIGINT) AS rows FROM customer_financials
UNION ALL
SELECT 'customer_financials' AS table_name, 'Num_of_Loan' AS column_name, CAST(count(*) - count(Num_of_Loan) AS BIGINT) AS nulls, CAST(count(*) AS BIGINT) AS rows FROM customer_financials
UNION ALL
SELECT 'customer_financials' AS table_name, 'Loan_Purposes' AS column_name, CAST(count(*) - count(Loan_Purposes) AS BIGINT) AS nulls, CAST(count(*) AS BIGINT) AS rows FROM customer_financials
UNION ALL
SELECT 'customer_financials' AS table_name, 'Delay_from_due_date' AS column_name, CAST(count(*) - count(Delay_from_due_date) AS BIGINT) AS nulls, CAST(count(*) AS BIGINT) AS rows FROM customer_financials
UNION ALL
SELECT 'customer_financials' AS table_name, 'Num_of_Delayed_Payment' AS column_name, CAST(count(*) - count(Num_of_Delayed_Payment) AS BIGINT) AS nulls, CAST(count(*) AS BIGINT) AS rows FROM customer_financials
UNION ALL
SELECT 'customer_financials' AS table_name, 'Changed_Credit_Limit' AS column_name, CAST(count(*) - count(Changed_Credit_Limit) AS BIGINT) AS nulls, CAST(count(*) AS BIGINT) AS rows FROM customer_financials
UNION ALL
SELECT 'customer_financials' AS table_name, 'Num_Credit_Inquiries' AS column_name, CAST(count(*) - count(Num_Credit_Inquiries) AS BIGINT) AS nulls, CAST(count(*) AS BIGINT) AS rows FROM customer_financials
UNION ALL
SELECT 'customer_financials' AS table_name, 'Credit_Mix' AS column_name, CAST(count(*) - count(Credit_Mix) AS BIGINT) AS nulls, CAST(count(*) AS BIGINT) AS rows FROM customer_financials
UNION ALL
SELECT 'customer_financials' AS table_name, 'Outstanding_Debt' AS column_name, CAST(count(*) - count(Outstanding_Debt) AS BIGINT) AS nulls, CAST(count(*) AS BIGINT) AS rows FROM customer_financials
UNION ALL
SELECT 'customer_financials' AS table_name, 'Credit_Utilization_Ratio' AS column_name, CAST(count(*) - count(Credit_Utilization_Ratio) AS BIGINT) AS nulls, CAST(count(*) AS BIGINT) AS rows FROM customer_financials
UNION ALL
SELECT 'customer_financials' AS table_name, 'Total_EMI_per_month' AS column_name, CAST(count(*) - count(Total_EMI_per_month) AS BIGINT) AS nulls, CAST(count(*) AS BIGINT) AS rows FROM customer_financials
UNION ALL
SELECT 'customer_financials' AS table_name, 'Amount_invested_monthly' AS column_name, CAST(count(*) - count(Amount_invested_monthly) AS BIGINT) AS nulls, CAST(count(*) AS BIGINT) AS rows FROM customer_financials
UNION ALL
SELECT 'customer_financials' AS table_name, 'Monthly_Balance' AS column_name, CAST(count(*) - count(Monthly_Balance) AS BIGINT) AS nulls, CAST(count(*) AS BIGINT) AS rows FROM customer_financials
UNION ALL
SELECT 'customer_financials' AS table_name, 'snapshot_date' AS column_name, CAST(count(*) - count(snapshot_date) AS BIGINT) AS nulls, CAST(count(*) AS BIGINT) AS rows FROM customer_financials
UNION ALL
SELECT 'feature_clickstream' AS table_name, 'fe_1' AS column_name, CAST(count(*) - count(fe_1) AS BIGINT) AS nulls, CAST(count(*) AS BIGINT) AS rows FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS table_name, 'fe_2' AS column_name, CAST(count(*) - count(fe_2) AS BIGINT) AS nulls, CAST(count(*) AS BIGINT) AS rows FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS table_name, 'fe_3' AS column_name, CAST(count(*) - count(fe_3) AS BIGINT) AS nulls, CAST(count(*) AS BIGINT) AS rows FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS table_name, 'fe_4' AS column_name, CAST(count(*) - count(fe_4) AS BIGINT) AS nulls, CAST(count(*) AS BIGINT) AS rows FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS table_name, 'fe_5' AS column_name, CAST(count(*) - count(fe_5) AS BIGINT) AS nulls, CAST(count(*) AS BIGINT) AS rows FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS table_name, 'fe_6' AS column_name, CAST(count(*) - count(fe_6) AS BIGINT) AS nulls, CAST(count(*) AS BIGINT) AS rows FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS table_name, 'fe_7' AS column_name, CAST(count(*) - count(fe_7) AS BIGINT) AS nulls, CAST(count(*) AS BIGINT) AS rows FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS table_name, 'fe_8' AS column_name, CAST(count(*) - count(fe_8) AS BIGINT) AS nulls, CAST(count(*) AS BIGINT) AS rows FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS table_name, 'fe_9' AS column_name, CAST(count(*) - count(fe_9) AS BIGINT) AS nulls, CAST(count(*) AS BIGINT) AS rows FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS table_name, 'fe_10' AS column_name, CAST(count(*) - count(fe_10) AS BIGINT) AS nulls, CAST(count(*) AS BIGINT) AS rows FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS table_name, 'fe_11' AS column_name, CAST(count(*) - count(fe_11) AS BIGINT) AS nulls, CAST(count(*) AS BIGINT) AS rows FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS table_name, 'fe_12' AS column_name, CAST(count(*) - count(fe_12) AS BIGINT) AS nulls, CAST(count(*) AS BIGINT) AS rows FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS table_name, 'fe_13' AS column_name, CAST(count(*) - count(fe_13) AS BIGINT) AS nulls, CAST(count(*) AS BIGINT) AS rows FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS table_name, 'fe_14' AS column_name, CAST(count(*) - count(fe_14) AS BIGINT) AS nulls, CAST(count(*) AS BIGINT) AS rows FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS table_name, 'fe_15' AS column_name, CAST(count(*) - count(fe_15) AS BIGINT) AS nulls, CAST(count(*) AS BIGINT) AS rows FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS table_name, 'fe_16' AS column_name, CAST(count(*) - count(fe_16) AS BIGINT) AS nulls, CAST(count(*) AS BIGINT) AS rows FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS table_name, 'fe_17' AS column_name, CAST(count(*) - count(fe_17) AS BIGINT) AS nulls, CAST(count(*) AS BIGINT) AS rows FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS table_name, 'fe_18' AS column_name, CAST(count(*) - count(fe_18) AS BIGINT) AS nulls, CAST(count(*) AS BIGINT) AS rows FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS table_name, 'fe_19' AS column_name, CAST(count(*) - count(fe_19) AS BIGINT) AS nulls, CAST(count(*) AS BIGINT) AS rows FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS table_name, 'fe_20' AS column_name, CAST(count(*) - count(fe_20) AS BIGINT) AS nulls, CAST(count(*) AS BIGINT) AS rows FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS table_name, 'Customer_ID' AS column_name, CAST(count(*) - count(Customer_ID) AS BIGINT) AS nulls, CAST(count(*) AS BIGINT) AS rows FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS table_name, 'snapshot_date' AS column_name, CAST(count(*) - count(snapshot_date) AS BIGINT) AS nulls, CAST(count(*) AS BIGINT) AS rows FROM feature_clickstream
