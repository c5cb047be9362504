SELECT 'loan_daily' AS table_name, 'tenure' AS column_name, CAST(count(tenure) AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE tenure IS NOT NULL AND (CASE WHEN regexp_full_match(tenure, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(tenure AS DOUBLE) END) IS NULL AND (CASE WHEN regexp_full_match(regexp_replace(tenure, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(tenure, '[^0-9.\-]', '', 'g') AS DOUBLE) END) IS NOT NULL) AS BIGINT) AS scrubbed, CAST(count(*) FILTER (WHERE tenure IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(tenure, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(tenure, '[^0-9.\-]', '', 'g') AS DOUBLE) END) IS NULL) AS BIGINT) AS unreadable FROM loan_daily
UNION ALL
SELECT 'loan_daily' AS table_name, 'installment_num' AS column_name, CAST(count(installment_num) AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE installment_num IS NOT NULL AND (CASE WHEN regexp_full_match(installment_num, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(installment_num AS DOUBLE) END) IS NULL AND (CASE WHEN regexp_full_match(regexp_replace(installment_num, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(installment_num, '[^0-9.\-]', '', 'g') AS DOUBLE) END) IS NOT NULL) AS BIGINT) AS scrubbed, CAST(count(*) FILTER (WHERE installment_num IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(installment_num, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(installment_num, '[^0-9.\-]', '', 'g') AS DOUBLE) END) IS NULL) AS BIGINT) AS unreadable FROM loan_daily
UNION ALL
SELECT 'loan_daily' AS table_name, 'loan_amt' AS column_name, CAST(count(loan_amt) AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE loan_amt IS NOT NULL AND (CASE WHEN regexp_full_match(loan_amt, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(loan_amt AS DOUBLE) END) IS NULL AND (CASE WHEN regexp_full_match(regexp_replace(loan_amt, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(loan_amt, '[^0-9.\-]', '', 'g') AS DOUBLE) END) IS NOT NULL) AS BIGINT) AS scrubbed, CAST(count(*) FILTER (WHERE loan_amt IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(loan_amt, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(loan_amt, '[^0-9.\-]', '', 'g') AS DOUBLE) END) IS NULL) AS BIGINT) AS unreadable FROM loan_daily
UNION ALL
SELECT 'loan_daily' AS table_name, 'due_amt' AS column_name, CAST(count(due_amt) AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE due_amt IS NOT NULL AND (CASE WHEN regexp_full_match(due_amt, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(due_amt AS DOUBLE) END) IS NULL AND (CASE WHEN regexp_full_match(regexp_replace(due_amt, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(due_amt, '[^0-9.\-]', '', 'g') AS DOUBLE) END) IS NOT NULL) AS BIGINT) AS scrubbed, CAST(count(*) FILTER (WHERE due_amt IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(due_amt, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(due_amt, '[^0-9.\-]', '', 'g') AS DOUBLE) END) IS NULL) AS BIGINT) AS unreadable FROM loan_daily
UNION ALL
SELECT 'loan_daily' AS table_name, 'paid_amt' AS column_name, CAST(count(paid_amt) AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE paid_amt IS NOT NULL AND (CASE WHEN regexp_full_match(paid_amt, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(paid_amt AS DOUBLE) END) IS NULL AND (CASE WHEN regexp_full_match(regexp_replace(paid_amt, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(paid_amt, '[^0-9.\-]', '', 'g') AS DOUBLE) END) IS NOT NULL) AS BIGINT) AS scrubbed, CAST(count(*) FILTER (WHERE paid_amt IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(paid_amt, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(paid_amt, '[^0-9.\-]', '', 'g') AS DOUBLE) END) IS NULL) AS BIGINT) AS unreadable FROM loan_daily
UNION ALL
SELECT 'loan_daily' AS table_name, 'overdue_amt' AS column_name, CAST(count(overdue_amt) AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE overdue_amt IS NOT NULL AND (CASE WHEN regexp_full_match(overdue_amt, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(overdue_amt AS DOUBLE) END) IS NULL AND (CASE WHEN regexp_full_match(regexp_replace(overdue_amt, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(overdue_amt, '[^0-9.\-]', '', 'g') AS DOUBLE) END) IS NOT NULL) AS BIGINT) AS scrubbed, CAST(count(*) FILTER (WHERE overdue_amt IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(overdue_amt, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(overdue_amt, '[^0-9.\-]', '', 'g') AS DOUBLE) END) IS NULL) AS BIGINT) AS unreadable FROM loan_daily
UNION ALL
SELECT 'loan_daily' AS table_name, 'balance' AS column_name, CAST(count(balance) AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE balance IS NOT NULL AND (CASE WHEN regexp_full_match(balance, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(balance AS DOUBLE) END) IS NULL AND (CASE WHEN regexp_full_match(regexp_replace(balance, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(balance, '[^0-9.\-]', '', 'g') AS DOUBLE) END) IS NOT NULL) AS BIGINT) AS scrubbed, CAST(count(*) FILTER (WHERE balance IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(balance, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(balance, '[^0-9.\-]', '', 'g') AS DOUBLE) END) IS NULL) AS BIGINT) AS unreadable FROM loan_daily
UNION ALL
SELECT 'loan_daily' AS table_name, 'loan_start_date' AS column_name, CAST(count(loan_start_date) AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE loan_start_date IS NOT NULL AND (CASE WHEN regexp_full_match(loan_start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(loan_start_date AS DATE) END) IS NULL AND (CASE WHEN regexp_full_match(loan_start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(loan_start_date AS DATE) END) IS NOT NULL) AS BIGINT) AS scrubbed, CAST(count(*) FILTER (WHERE loan_start_date IS NOT NULL AND (CASE WHEN regexp_full_match(loan_start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(loan_start_date AS DATE) END) IS NULL) AS BIGINT) AS unreadable FROM loan_daily
UNION ALL
SELECT 'loan_daily' AS table_name, 'snapshot_date' AS column_name, CAST(count(snapshot_date) AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE snapshot_date IS NOT NULL AND (CASE WHEN regexp_full_match(snapshot_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(snapshot_date AS DATE) END) IS NULL AND (CASE WHEN regexp_full_match(snapshot_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(snapshot_date AS DATE) END) IS NOT NULL) AS BIGINT) AS scrubbed, CAST(count(*) FILTER (WHERE snapshot_date IS NOT NULL AND (CASE WHEN regexp_full_match(snapshot_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(snapshot_date AS DATE) END) IS NULL) AS BIGINT) AS unreadable FROM loan_daily
UNION ALL
SELECT 'customer_attributes' AS table_name, 'Age' AS column_name, CAST(count(Age) AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE Age IS NOT NULL AND (CASE WHEN (CASE WHEN regexp_full_match(Age, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(Age AS DOUBLE) END) > -2147483649 AND (CASE WHEN regexp_full_match(Age, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(Age AS DOUBLE) END) < 2147483648 THEN CAST(trunc((CASE WHEN regexp_full_match(Age, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(Age AS DOUBLE) END)) AS INTEGER) END) IS NULL AND (CASE WHEN (CASE WHEN regexp_full_match(regexp_replace(Age, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(Age, '[^0-9.\-]', '', 'g') AS DOUBLE) END) > -2147483649 AND (CASE WHEN regexp_full_match(regexp_replace(Age, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(Age, '[^0-9.\-]', '', 'g') AS DOUBLE) END) < 2147483648 THEN CAST(trunc((CASE WHEN regexp_full_match(regexp_replace(Age, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(Age, '[^0-9.\-]', '', 'g') AS DOUBLE) END)) AS INTEGER) END) IS NOT NULL) AS BIGINT) AS scrubbed, CAST(count(*) FILTER (WHERE Age IS NOT NULL AND (CASE WHEN (CASE WHEN regexp_full_match(regexp_replace(Age, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(Age, '[^0-9.\-]', '', 'g') AS DOUBLE) END) > -2147483649 AND (CASE WHEN regexp_full_match(regexp_replace(Age, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(Age, '[^0-9.\-]', '', 'g') AS DOUBLE) END) < 2147483648 THEN CAST(trunc((CASE WHEN regexp_full_match(regexp_replace(Age, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(Age, '[^0-9.\-]', '', 'g') AS DOUBLE) END)) AS INTEGER) END) IS NULL) AS BIGINT) AS unreadable FROM customer_attributes
UNION ALL
SELECT 'customer_attributes' AS table_name, 'snapshot_date' AS column_name, CAST(count(snapshot_date) AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE snapshot_date IS NOT NULL AND (CASE WHEN regexp_full_match(snapshot_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(snapshot_date AS DATE) END) IS NULL AND (CASE WHEN regexp_full_match(snapshot_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(snapshot_date AS DATE) END) IS NOT NULL) AS BIGINT) AS scrubbed, CAST(count(*) FILTER (WHERE snapshot_date IS NOT NULL AND (CASE WHEN regexp_full_match(snapshot_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(snapshot_date AS DATE) END) IS NULL) AS BIGINT) AS unreadable FROM customer_attributes
UNION ALL
SELECT 'customer_financials' AS table_name, 'Annual_Income' AS column_name, CAST(count(Annual_Income) AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE Annual_Income IS NOT NULL AND (CASE WHEN regexp_full_match(Annual_Income, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(Annual_Income AS DOUBLE) END) IS NULL AND (CASE WHEN regexp_full_match(regexp_replace(Annual_Income, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(Annual_Income, '[^0-9.\-]', '', 'g') AS DOUBLE) END) IS NOT NULL) AS BIGINT) AS scrubbed, CAST(count(*) FILTER (WHERE Annual_Income IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(Annual_Income, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(Annual_Income, '[^0-9.\-]', '', 'g') AS DOUBLE) END) IS NULL) AS BIGINT) AS unreadable FROM customer_financials
UNION ALL
SELECT 'customer_financials' AS table_name, 'Monthly_Inhand_Salary' AS column_name, CAST(count(Monthly_Inhand_Salary) AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE Monthly_Inhand_Salary IS NOT NULL AND (CASE WHEN regexp_full_match(Monthly_Inhand_Salary, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(Monthly_Inhand_Salary AS DOUBLE) END) IS NULL AND (CASE WHEN regexp_full_match(regexp_replace(Monthly_Inhand_Salary, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(Monthly_Inhand_Salary, '[^0-9.\-]', '', 'g') AS DOUBLE) END) IS NOT NULL) AS BIGINT) AS scrubbed, CAST(count(*) FILTER (WHERE Monthly_Inhand_Salary IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(Monthly_Inhand_Salary, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(Monthly_Inhand_Salary, '[^0-9.\-]', '', 'g') AS DOUBLE) END) IS NULL) AS BIGINT) AS unreadable FROM customer_financials
UNION ALL
SELECT 'customer_financials' AS table_name, 'Num_Bank_Accounts' AS column_name, CAST(count(Num_Bank_Accounts) AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE Num_Bank_Accounts IS NOT NULL AND (CASE WHEN regexp_full_match(Num_Bank_Accounts, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(Num_Bank_Accounts AS DOUBLE) END) IS NULL AND (CASE WHEN regexp_full_match(regexp_replace(Num_Bank_Accounts, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(Num_Bank_Accounts, '[^0-9.\-]', '', 'g') AS DOUBLE) END) IS NOT NULL) AS BIGINT) AS scrubbed, CAST(count(*) FILTER (WHERE Num_Bank_Accounts IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(Num_Bank_Accounts, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(Num_Bank_Accounts, '[^0-9.\-]', '', 'g') AS DOUBLE) END) IS NULL) AS BIGINT) AS unreadable FROM customer_financials
UNION ALL
SELECT 'customer_financials' AS table_name, 'Num_Credit_Card' AS column_name, CAST(count(Num_Credit_Card) AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE Num_Credit_Card IS NOT NULL AND (CASE WHEN regexp_full_match(Num_Credit_Card, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(Num_Credit_Card AS DOUBLE) END) IS NULL AND (CASE WHEN regexp_full_match(regexp_replace(Num_Credit_Card, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(Num_Credit_Card, '[^0-9.\-]', '', 'g') AS DOUBLE) END) IS NOT NULL) AS BIGINT) AS scrubbed, CAST(count(*) FILTER (WHERE Num_Credit_Card IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(Num_Credit_Card, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(Num_Credit_Card, '[^0-9.\-]', '', 'g') AS DOUBLE) END) IS NULL) AS BIGINT) AS unreadable FROM customer_financials
UNION ALL
SELECT 'customer_financials' AS table_name, 'Interest_Rate' AS column_name, CAST(count(Interest_Rate) AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE Interest_Rate IS NOT NULL AND (CASE WHEN regexp_full_match(Interest_Rate, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(Interest_Rate AS DOUBLE) END) IS NULL AND (CASE WHEN regexp_full_match(regexp_replace(Interest_Rate, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(Interest_Rate, '[^0-9.\-]', '', 'g') AS DOUBLE) END) IS NOT NULL) AS BIGINT) AS scrubbed, CAST(count(*) FILTER (WHERE Interest_Rate IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(Interest_Rate, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(Interest_Rate, '[^0-9.\-]', '', 'g') AS DOUBLE) END) IS NULL) AS BIGINT) AS unreadable FROM customer_financials
UNION ALL
SELECT 'customer_financials' AS table_name, 'Num_of_Loan' AS column_name, CAST(count(Num_of_Loan) AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE Num_of_Loan IS NOT NULL AND (CASE WHEN regexp_full_match(Num_of_Loan, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(Num_of_Loan AS DOUBLE) END) IS NULL AND (CASE WHEN regexp_full_match(regexp_replace(Num_of_Loan, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(Num_of_Loan, '[^0-9.\-]', '', 'g') AS DOUBLE) END) IS NOT NULL) AS BIGINT) AS scrubbed, CAST(count(*) FILTER (WHERE Num_of_Loan IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(Num_of_Loan, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(Num_of_Loan, '[^0-9.\-]', '', 'g') AS DOUBLE) END) IS NULL) AS BIGINT) AS unreadable FROM customer_financials
UNION ALL
SELECT 'customer_financials' AS table_name, 'Delay_from_due_date' AS column_name, CAST(count(Delay_from_due_date) AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE Delay_from_due_date IS NOT NULL AND (CASE WHEN regexp_full_match(Delay_from_due_date, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(Delay_from_due_date AS DOUBLE) END) IS NULL AND (CASE WHEN regexp_full_match(regexp_replace(Delay_from_due_date, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(Delay_from_due_date, '[^0-9.\-]', '', 'g') AS DOUBLE) END) IS NOT NULL) AS BIGINT) AS scrubbed, CAST(count(*) FILTER (WHERE Delay_from_due_date IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(Delay_from_due_date, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(Delay_from_due_date, '[^0-9.\-]', '', 'g') AS DOUBLE) END) IS NULL) AS BIGINT) AS unreadable FROM customer_financials
UNION ALL
SELECT 'customer_financials' AS table_name, 'Num_of_Delayed_Payment' AS column_name, CAST(count(Num_of_Delayed_Payment) AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE Num_of_Delayed_Payment IS NOT NULL AND (CASE WHEN regexp_full_match(Num_of_Delayed_Payment, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(Num_of_Delayed_Payment AS DOUBLE) END) IS NULL AND (CASE WHEN regexp_full_match(regexp_replace(Num_of_Delayed_Payment, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(Num_of_Delayed_Payment, '[^0-9.\-]', '', 'g') AS DOUBLE) END) IS NOT NULL) AS BIGINT) AS scrubbed, CAST(count(*) FILTER (WHERE Num_of_Delayed_Payment IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(Num_of_Delayed_Payment, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(Num_of_Delayed_Payment, '[^0-9.\-]', '', 'g') AS DOUBLE) END) IS NULL) AS BIGINT) AS unreadable FROM customer_financials
UNION ALL
SELECT 'customer_financials' AS table_name, 'Changed_Credit_Limit' AS column_name, CAST(count(Changed_Credit_Limit) AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE Changed_Credit_Limit IS NOT NULL AND (CASE WHEN regexp_full_match(Changed_Credit_Limit, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(Changed_Credit_Limit AS DOUBLE) END) IS NULL AND (CASE WHEN regexp_full_match(regexp_replace(Changed_Credit_Limit, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(Changed_Credit_Limit, '[^0-9.\-]', '', 'g') AS DOUBLE) END) IS NOT NULL) AS BIGINT) AS scrubbed, CAST(count(*) FILTER (WHERE Changed_Credit_Limit IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(Changed_Credit_Limit, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(Changed_Credit_Limit, '[^0-9.\-]', '', 'g') AS DOUBLE) END) IS NULL) AS BIGINT) AS unreadable FROM customer_financials
UNION ALL
SELECT 'customer_financials' AS table_name, 'Num_Credit_Inquiries' AS column_name, CAST(count(Num_Credit_Inquiries) AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE Num_Credit_Inquiries IS NOT NULL AND (CASE WHEN regexp_full_match(Num_Credit_Inquiries, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(Num_Credit_Inquiries AS DOUBLE) END) IS NULL AND (CASE WHEN regexp_full_match(regexp_replace(Num_Credit_Inquiries, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(Num_Credit_Inquiries, '[^0-9.\-]', '', 'g') AS DOUBLE) END) IS NOT NULL) AS BIGINT) AS scrubbed, CAST(count(*) FILTER (WHERE Num_Credit_Inquiries IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(Num_Credit_Inquiries, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(Num_Credit_Inquiries, '[^0-9.\-]', '', 'g') AS DOUBLE) END) IS NULL) AS BIGINT) AS unreadable FROM customer_financials
UNION ALL
SELECT 'customer_financials' AS table_name, 'Outstanding_Debt' AS column_name, CAST(count(Outstanding_Debt) AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE Outstanding_Debt IS NOT NULL AND (CASE WHEN regexp_full_match(Outstanding_Debt, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(Outstanding_Debt AS DOUBLE) END) IS NULL AND (CASE WHEN regexp_full_match(regexp_replace(Outstanding_Debt, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(Outstanding_Debt, '[^0-9.\-]', '', 'g') AS DOUBLE) END) IS NOT NULL) AS BIGINT) AS scrubbed, CAST(count(*) FILTER (WHERE Outstanding_Debt IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(Outstanding_Debt, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(Outstanding_Debt, '[^0-9.\-]', '', 'g') AS DOUBLE) END) IS NULL) AS BIGINT) AS unreadable FROM customer_financials
UNION ALL
SELECT 'customer_financials' AS table_name, 'Credit_Utilization_Ratio' AS column_name, CAST(count(Credit_Utilization_Ratio) AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE Credit_Utilization_Ratio IS NOT NULL AND (CASE WHEN regexp_full_match(Credit_Utilization_Ratio, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(Credit_Utilization_Ratio AS DOUBLE) END) IS NULL AND (CASE WHEN regexp_full_match(regexp_replace(Credit_Utilization_Ratio, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(Credit_Utilization_Ratio, '[^0-9.\-]', '', 'g') AS DOUBLE) END) IS NOT NULL) AS BIGINT) AS scrubbed, CAST(count(*) FILTER (WHERE Credit_Utilization_Ratio IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(Credit_Utilization_Ratio, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(Credit_Utilization_Ratio, '[^0-9.\-]', '', 'g') AS DOUBLE) END) IS NULL) AS BIGINT) AS unreadable FROM customer_financials
UNION ALL
SELECT 'customer_financials' AS table_name, 'Total_EMI_per_month' AS column_name, CAST(count(Total_EMI_per_month) AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE Total_EMI_per_month IS NOT NULL AND (CASE WHEN regexp_full_match(Total_EMI_per_month, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(Total_EMI_per_month AS DOUBLE) END) IS NULL AND (CASE WHEN regexp_full_match(regexp_replace(Total_EMI_per_month, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(Total_EMI_per_month, '[^0-9.\-]', '', 'g') AS DOUBLE) END) IS NOT NULL) AS BIGINT) AS scrubbed, CAST(count(*) FILTER (WHERE Total_EMI_per_month IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(Total_EMI_per_month, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(Total_EMI_per_month, '[^0-9.\-]', '', 'g') AS DOUBLE) END) IS NULL) AS BIGINT) AS unreadable FROM customer_financials
UNION ALL
SELECT 'customer_financials' AS table_name, 'Amount_invested_monthly' AS column_name, CAST(count(Amount_invested_monthly) AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE Amount_invested_monthly IS NOT NULL AND (CASE WHEN regexp_full_match(Amount_invested_monthly, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(Amount_invested_monthly AS DOUBLE) END) IS NULL AND (CASE WHEN regexp_full_match(regexp_replace(Amount_invested_monthly, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(Amount_invested_monthly, '[^0-9.\-]', '', 'g') AS DOUBLE) END) IS NOT NULL) AS BIGINT) AS scrubbed, CAST(count(*) FILTER (WHERE Amount_invested_monthly IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(Amount_invested_monthly, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(Amount_invested_monthly, '[^0-9.\-]', '', 'g') AS DOUBLE) END) IS NULL) AS BIGINT) AS unreadable FROM customer_financials
UNION ALL
SELECT 'customer_financials' AS table_name, 'Monthly_Balance' AS column_name, CAST(count(Monthly_Balance) AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE Monthly_Balance IS NOT NULL AND (CASE WHEN regexp_full_match(Monthly_Balance, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(Monthly_Balance AS DOUBLE) END) IS NULL AND (CASE WHEN regexp_full_match(regexp_replace(Monthly_Balance, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(Monthly_Balance, '[^0-9.\-]', '', 'g') AS DOUBLE) END) IS NOT NULL) AS BIGINT) AS scrubbed, CAST(count(*) FILTER (WHERE Monthly_Balance IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(Monthly_Balance, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(Monthly_Balance, '[^0-9.\-]', '', 'g') AS DOUBLE) END) IS NULL) AS BIGINT) AS unreadable FROM customer_financials
UNION ALL
SELECT 'customer_financials' AS table_name, 'snapshot_date' AS column_name, CAST(count(snapshot_date) AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE snapshot_date IS NOT NULL AND (CASE WHEN regexp_full_match(snapshot_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(snapshot_date AS DATE) END) IS NULL AND (CASE WHEN regexp_full_match(snapshot_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(snapshot_date AS DATE) END) IS NOT NULL) AS BIGINT) AS scrubbed, CAST(count(*) FILTER (WHERE snapshot_date IS NOT NULL AND (CASE WHEN regexp_full_match(snapshot_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(snapshot_date AS DATE) END) IS NULL) AS BIGINT) AS unreadable FROM customer_financials
UNION ALL
SELECT 'feature_clickstream' AS table_name, 'fe_1' AS column_name, CAST(count(fe_1) AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE fe_1 IS NOT NULL AND (CASE WHEN fe_1 = 'NaN' THEN CAST('NaN' AS DOUBLE) ELSE (CASE WHEN regexp_full_match(fe_1, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(fe_1 AS DOUBLE) END) END) IS NULL AND (CASE WHEN fe_1 = 'NaN' THEN CAST('NaN' AS DOUBLE) ELSE (CASE WHEN regexp_full_match(fe_1, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(fe_1 AS DOUBLE) END) END) IS NOT NULL) AS BIGINT) AS scrubbed, CAST(count(*) FILTER (WHERE fe_1 IS NOT NULL AND (CASE WHEN fe_1 = 'NaN' THEN CAST('NaN' AS DOUBLE) ELSE (CASE WHEN regexp_full_match(fe_1, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(fe_1 AS DOUBLE) END) END) IS NULL) AS BIGINT) AS unreadable FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS table_name, 'fe_2' AS column_name, CAST(count(fe_2) AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE fe_2 IS NOT NULL AND (CASE WHEN fe_2 = 'NaN' THEN CAST('NaN' AS DOUBLE) ELSE (CASE WHEN regexp_full_match(fe_2, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(fe_2 AS DOUBLE) END) END) IS NULL AND (CASE WHEN fe_2 = 'NaN' THEN CAST('NaN' AS DOUBLE) ELSE (CASE WHEN regexp_full_match(fe_2, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(fe_2 AS DOUBLE) END) END) IS NOT NULL) AS BIGINT) AS scrubbed, CAST(count(*) FILTER (WHERE fe_2 IS NOT NULL AND (CASE WHEN fe_2 = 'NaN' THEN CAST('NaN' AS DOUBLE) ELSE (CASE WHEN regexp_full_match(fe_2, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(fe_2 AS DOUBLE) END) END) IS NULL) AS BIGINT) AS unreadable FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS table_name, 'fe_3' AS column_name, CAST(count(fe_3) AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE fe_3 IS NOT NULL AND (CASE WHEN fe_3 = 'NaN' THEN CAST('NaN' AS DOUBLE) ELSE (CASE WHEN regexp_full_match(fe_3, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(fe_3 AS DOUBLE) END) END) IS NULL AND (CASE WHEN fe_3 = 'NaN' THEN CAST('NaN' AS DOUBLE) ELSE (CASE WHEN regexp_full_match(fe_3, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(fe_3 AS DOUBLE) END) END) IS NOT NULL) AS BIGINT) AS scrubbed, CAST(count(*) FILTER (WHERE fe_3 IS NOT NULL AND (CASE WHEN fe_3 = 'NaN' THEN CAST('NaN' AS DOUBLE) ELSE (CASE WHEN regexp_full_match(fe_3, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(fe_3 AS DOUBLE) END) END) IS NULL) AS BIGINT) AS unreadable FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS table_name, 'fe_4' AS column_name, CAST(count(fe_4) AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE fe_4 IS NOT NULL AND (CASE WHEN fe_4 = 'NaN' THEN CAST('NaN' AS DOUBLE) ELSE (CASE WHEN regexp_full_match(fe_4, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(fe_4 AS DOUBLE) END) END) IS NULL AND (CASE WHEN fe_4 = 'NaN' THEN CAST('NaN' AS DOUBLE) ELSE (CASE WHEN regexp_full_match(fe_4, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(fe_4 AS DOUBLE) END) END) IS NOT NULL) AS BIGINT) AS scrubbed, CAST(count(*) FILTER (WHERE fe_4 IS NOT NULL AND (CASE WHEN fe_4 = 'NaN' THEN CAST('NaN' AS DOUBLE) ELSE (CASE WHEN regexp_full_match(fe_4, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(fe_4 AS DOUBLE) END) END) IS NULL) AS BIGINT) AS unreadable FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS table_name, 'fe_5' AS column_name, CAST(count(fe_5) AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE fe_5 IS NOT NULL AND (CASE WHEN fe_5 = 'NaN' THEN CAST('NaN' AS DOUBLE) ELSE (CASE WHEN regexp_full_match(fe_5, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(fe_5 AS DOUBLE) END) END) IS NULL AND (CASE WHEN fe_5 = 'NaN' THEN CAST('NaN' AS DOUBLE) ELSE (CASE WHEN regexp_full_match(fe_5, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(fe_5 AS DOUBLE) END) END) IS NOT NULL) AS BIGINT) AS scrubbed, CAST(count(*) FILTER (WHERE fe_5 IS NOT NULL AND (CASE WHEN fe_5 = 'NaN' THEN CAST('NaN' AS DOUBLE) ELSE (CASE WHEN regexp_full_match(fe_5, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(fe_5 AS DOUBLE) END) END) IS NULL) AS BIGINT) AS unreadable FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS table_name, 'fe_6' AS column_name, CAST(count(fe_6) AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE fe_6 IS NOT NULL AND (CASE WHEN fe_6 = 'NaN' THEN CAST('NaN' AS DOUBLE) ELSE (CASE WHEN regexp_full_match(fe_6, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(fe_6 AS DOUBLE) END) END) IS NULL AND (CASE WHEN fe_6 = 'NaN' THEN CAST('NaN' AS DOUBLE) ELSE (CASE WHEN regexp_full_match(fe_6, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(fe_6 AS DOUBLE) END) END) IS NOT NULL) AS BIGINT) AS scrubbed, CAST(count(*) FILTER (WHERE fe_6 IS NOT NULL AND (CASE WHEN fe_6 = 'NaN' THEN CAST('NaN' AS DOUBLE) ELSE (CASE WHEN regexp_full_match(fe_6, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(fe_6 AS DOUBLE) END) END) IS NULL) AS BIGINT) AS unreadable FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS table_name, 'fe_7' AS column_name, CAST(count(fe_7) AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE fe_7 IS NOT NULL AND (CASE WHEN fe_7 = 'NaN' THEN CAST('NaN' AS DOUBLE) ELSE (CASE WHEN regexp_full_match(fe_7, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(fe_7 AS DOUBLE) END) END) IS NULL AND (CASE WHEN fe_7 = 'NaN' THEN CAST('NaN' AS DOUBLE) ELSE (CASE WHEN regexp_full_match(fe_7, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(fe_7 AS DOUBLE) END) END) IS NOT NULL) AS BIGINT) AS scrubbed, CAST(count(*) FILTER (WHERE fe_7 IS NOT NULL AND (CASE WHEN fe_7 = 'NaN' THEN CAST('NaN' AS DOUBLE) ELSE (CASE WHEN regexp_full_match(fe_7, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(fe_7 AS DOUBLE) END) END) IS NULL) AS BIGINT) AS unreadable FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS table_name, 'fe_8' AS column_name, CAST(count(fe_8) AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE fe_8 IS NOT NULL AND (CASE WHEN fe_8 = 'NaN' THEN CAST('NaN' AS DOUBLE) ELSE (CASE WHEN regexp_full_match(fe_8, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(fe_8 AS DOUBLE) END) END) IS NULL AND (CASE WHEN fe_8 = 'NaN' THEN CAST('NaN' AS DOUBLE) ELSE (CASE WHEN regexp_full_match(fe_8, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(fe_8 AS DOUBLE) END) END) IS NOT NULL) AS BIGINT) AS scrubbed, CAST(count(*) FILTER (WHERE fe_8 IS NOT NULL AND (CASE WHEN fe_8 = 'NaN' THEN CAST('NaN' AS DOUBLE) ELSE (CASE WHEN regexp_full_match(fe_8, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(fe_8 AS DOUBLE) END) END) IS NULL) AS BIGINT) AS unreadable FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS table_name, 'fe_9' AS column_name, CAST(count(fe_9) AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE fe_9 IS NOT NULL AND (CASE WHEN fe_9 = 'NaN' THEN CAST('NaN' AS DOUBLE) ELSE (CASE WHEN regexp_full_match(fe_9, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(fe_9 AS DOUBLE) END) END) IS NULL AND (CASE WHEN fe_9 = 'NaN' THEN CAST('NaN' AS DOUBLE) ELSE (CASE WHEN regexp_full_match(fe_9, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(fe_9 AS DOUBLE) END) END) IS NOT NULL) AS BIGINT) AS scrubbed, CAST(count(*) FILTER (WHERE fe_9 IS NOT NULL AND (CASE WHEN fe_9 = 'NaN' THEN CAST('NaN' AS DOUBLE) ELSE (CASE WHEN regexp_full_match(fe_9, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(fe_9 AS DOUBLE) END) END) IS NULL) AS BIGINT) AS unreadable FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS table_name, 'fe_10' AS column_name, CAST(count(fe_10) AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE fe_10 IS NOT NULL AND (CASE WHEN fe_10 = 'NaN' THEN CAST('NaN' AS DOUBLE) ELSE (CASE WHEN regexp_full_match(fe_10, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(fe_10 AS DOUBLE) END) END) IS NULL AND (CASE WHEN fe_10 = 'NaN' THEN CAST('NaN' AS DOUBLE) ELSE (CASE WHEN regexp_full_match(fe_10, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(fe_10 AS DOUBLE) END) END) IS NOT NULL) AS BIGINT) AS scrubbed, CAST(count(*) FILTER (WHERE fe_10 IS NOT NULL AND (CASE WHEN fe_10 = 'NaN' THEN CAST('NaN' AS DOUBLE) ELSE (CASE WHEN regexp_full_match(fe_10, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(fe_10 AS DOUBLE) END) END) IS NULL) AS BIGINT) AS unreadable FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS table_name, 'fe_11' AS column_name, CAST(count(fe_11) AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE fe_11 IS NOT NULL AND (CASE WHEN fe_11 = 'NaN' THEN CAST('NaN' AS DOUBLE) ELSE (CASE WHEN regexp_full_match(fe_11, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(fe_11 AS DOUBLE) END) END) IS NULL AND (CASE WHEN fe_11 = 'NaN' THEN CAST('NaN' AS DOUBLE) ELSE (CASE WHEN regexp_full_match(fe_11, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(fe_11 AS DOUBLE) END) END) IS NOT NULL) AS BIGINT) AS scrubbed, CAST(count(*) FILTER (WHERE fe_11 IS NOT NULL AND (CASE WHEN fe_11 = 'NaN' THEN CAST('NaN' AS DOUBLE) ELSE (CASE WHEN regexp_full_match(fe_11, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(fe_11 AS DOUBLE) END) END) IS NULL) AS BIGINT) AS unreadable FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS table_name, 'fe_12' AS column_name, CAST(count(fe_12) AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE fe_12 IS NOT NULL AND (CASE WHEN fe_12 = 'NaN' THEN CAST('NaN' AS DOUBLE) ELSE (CASE WHEN regexp_full_match(fe_12, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(fe_12 AS DOUBLE) END) END) IS NULL AND (CASE WHEN fe_12 = 'NaN' THEN CAST('NaN' AS DOUBLE) ELSE (CASE WHEN regexp_full_match(fe_12, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(fe_12 AS DOUBLE) END) END) IS NOT NULL) AS BIGINT) AS scrubbed, CAST(count(*) FILTER (WHERE fe_12 IS NOT NULL AND (CASE WHEN fe_12 = 'NaN' THEN CAST('NaN' AS DOUBLE) ELSE (CASE WHEN regexp_full_match(fe_12, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(fe_12 AS DOUBLE) END) END) IS NULL) AS BIGINT) AS unreadable FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS table_name, 'fe_13' AS column_name, CAST(count(fe_13) AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE fe_13 IS NOT NULL AND (CASE WHEN fe_13 = 'NaN' THEN CAST('NaN' AS DOUBLE) ELSE (CASE WHEN regexp_full_match(fe_13, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(fe_13 AS DOUBLE) END) END) IS NULL AND (CASE WHEN fe_13 = 'NaN' THEN CAST('NaN' AS DOUBLE) ELSE (CASE WHEN regexp_full_match(fe_13, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(fe_13 AS DOUBLE) END) END) IS NOT NULL) AS BIGINT) AS scrubbed, CAST(count(*) FILTER (WHERE fe_13 IS NOT NULL AND (CASE WHEN fe_13 = 'NaN' THEN CAST('NaN' AS DOUBLE) ELSE (CASE WHEN regexp_full_match(fe_13, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(fe_13 AS DOUBLE) END) END) IS NULL) AS BIGINT) AS unreadable FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS table_name, 'fe_14' AS column_name, CAST(count(fe_14) AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE fe_14 IS NOT NULL AND (CASE WHEN fe_14 = 'NaN' THEN CAST('NaN' AS DOUBLE) ELSE (CASE WHEN regexp_full_match(fe_14, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(fe_14 AS DOUBLE) END) END) IS NULL AND (CASE WHEN fe_14 = 'NaN' THEN CAST('NaN' AS DOUBLE) ELSE (CASE WHEN regexp_full_match(fe_14, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(fe_14 AS DOUBLE) END) END) IS NOT NULL) AS BIGINT) AS scrubbed, CAST(count(*) FILTER (WHERE fe_14 IS NOT NULL AND (CASE WHEN fe_14 = 'NaN' THEN CAST('NaN' AS DOUBLE) ELSE (CASE WHEN regexp_full_match(fe_14, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(fe_14 AS DOUBLE) END) END) IS NULL) AS BIGINT) AS unreadable FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS table_name, 'fe_15' AS column_name, CAST(count(fe_15) AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE fe_15 IS NOT NULL AND (CASE WHEN fe_15 = 'NaN' THEN CAST('NaN' AS DOUBLE) ELSE (CASE WHEN regexp_full_match(fe_15, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(fe_15 AS DOUBLE) END) END) IS NULL AND (CASE WHEN fe_15 = 'NaN' THEN CAST('NaN' AS DOUBLE) ELSE (CASE WHEN regexp_full_match(fe_15, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(fe_15 AS DOUBLE) END) END) IS NOT NULL) AS BIGINT) AS scrubbed, CAST(count(*) FILTER (WHERE fe_15 IS NOT NULL AND (CASE WHEN fe_15 = 'NaN' THEN CAST('NaN' AS DOUBLE) ELSE (CASE WHEN regexp_full_match(fe_15, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(fe_15 AS DOUBLE) END) END) IS NULL) AS BIGINT) AS unreadable FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS table_name, 'fe_16' AS column_name, CAST(count(fe_16) AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE fe_16 IS NOT NULL AND (CASE WHEN fe_16 = 'NaN' THEN CAST('NaN' AS DOUBLE) ELSE (CASE WHEN regexp_full_match(fe_16, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(fe_16 AS DOUBLE) END) END) IS NULL AND (CASE WHEN fe_16 = 'NaN' THEN CAST('NaN' AS DOUBLE) ELSE (CASE WHEN regexp_full_match(fe_16, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(fe_16 AS DOUBLE) END) END) IS NOT NULL) AS BIGINT) AS scrubbed, CAST(count(*) FILTER (WHERE fe_16 IS NOT NULL AND (CASE WHEN fe_16 = 'NaN' THEN CAST('NaN' AS DOUBLE) ELSE (CASE WHEN regexp_full_match(fe_16, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(fe_16 AS DOUBLE) END) END) IS NULL) AS BIGINT) AS unreadable FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS table_name, 'fe_17' AS column_name, CAST(count(fe_17) AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE fe_17 IS NOT NULL AND (CASE WHEN fe_17 = 'NaN' THEN CAST('NaN' AS DOUBLE) ELSE (CASE WHEN regexp_full_match(fe_17, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(fe_17 AS DOUBLE) END) END) IS NULL AND (CASE WHEN fe_17 = 'NaN' THEN CAST('NaN' AS DOUBLE) ELSE (CASE WHEN regexp_full_match(fe_17, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(fe_17 AS DOUBLE) END) END) IS NOT NULL) AS BIGINT) AS scrubbed, CAST(count(*) FILTER (WHERE fe_17 IS NOT NULL AND (CASE WHEN fe_17 = 'NaN' THEN CAST('NaN' AS DOUBLE) ELSE (CASE WHEN regexp_full_match(fe_17, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(fe_17 AS DOUBLE) END) END) IS NULL) AS BIGINT) AS unreadable FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS table_name, 'fe_18' AS column_name, CAST(count(fe_18) AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE fe_18 IS NOT NULL AND (CASE WHEN fe_18 = 'NaN' THEN CAST('NaN' AS DOUBLE) ELSE (CASE WHEN regexp_full_match(fe_18, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(fe_18 AS DOUBLE) END) END) IS NULL AND (CASE WHEN fe_18 = 'NaN' THEN CAST('NaN' AS DOUBLE) ELSE (CASE WHEN regexp_full_match(fe_18, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(fe_18 AS DOUBLE) END) END) IS NOT NULL) AS BIGINT) AS scrubbed, CAST(count(*) FILTER (WHERE fe_18 IS NOT NULL AND (CASE WHEN fe_18 = 'NaN' THEN CAST('NaN' AS DOUBLE) ELSE (CASE WHEN regexp_full_match(fe_18, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(fe_18 AS DOUBLE) END) END) IS NULL) AS BIGINT) AS unreadable FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS table_name, 'fe_19' AS column_name, CAST(count(fe_19) AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE fe_19 IS NOT NULL AND (CASE WHEN fe_19 = 'NaN' THEN CAST('NaN' AS DOUBLE) ELSE (CASE WHEN regexp_full_match(fe_19, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(fe_19 AS DOUBLE) END) END) IS NULL AND (CASE WHEN fe_19 = 'NaN' THEN CAST('NaN' AS DOUBLE) ELSE (CASE WHEN regexp_full_match(fe_19, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(fe_19 AS DOUBLE) END) END) IS NOT NULL) AS BIGINT) AS scrubbed, CAST(count(*) FILTER (WHERE fe_19 IS NOT NULL AND (CASE WHEN fe_19 = 'NaN' THEN CAST('NaN' AS DOUBLE) ELSE (CASE WHEN regexp_full_match(fe_19, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(fe_19 AS DOUBLE) END) END) IS NULL) AS BIGINT) AS unreadable FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS table_name, 'fe_20' AS column_name, CAST(count(fe_20) AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE fe_20 IS NOT NULL AND (CASE WHEN fe_20 = 'NaN' THEN CAST('NaN' AS DOUBLE) ELSE (CASE WHEN regexp_full_match(fe_20, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(fe_20 AS DOUBLE) END) END) IS NULL AND (CASE WHEN fe_20 = 'NaN' THEN CAST('NaN' AS DOUBLE) ELSE (CASE WHEN regexp_full_match(fe_20, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(fe_20 AS DOUBLE) END) END) IS NOT NULL) AS BIGINT) AS scrubbed, CAST(count(*) FILTER (WHERE fe_20 IS NOT NULL AND (CASE WHEN fe_20 = 'NaN' THEN CAST('NaN' AS DOUBLE) ELSE (CASE WHEN regexp_full_match(fe_20, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(fe_20 AS DOUBLE) END) END) IS NULL) AS BIGINT) AS unreadable FROM feature_clickstream
UNION ALL
SELECT 'feature_clickstream' AS table_name, 'snapshot_date' AS column_name, CAST(count(snapshot_date) AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE snapshot_date IS NOT NULL AND (CASE WHEN regexp_full_match(snapshot_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(snapshot_date AS DATE) END) IS NULL AND (CASE WHEN regexp_full_match(snapshot_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(snapshot_date AS DATE) END) IS NOT NULL) AS BIGINT) AS scrubbed, CAST(count(*) FILTER (WHERE snapshot_date IS NOT NULL AND (CASE WHEN regexp_full_match(snapshot_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(snapshot_date AS DATE) END) IS NULL) AS BIGINT) AS unreadable FROM feature_clickstream
