WITH req(table_name, column_name) AS (VALUES ('loan_daily', 'loan_id'), ('loan_daily', 'Customer_ID'), ('loan_daily', 'loan_start_date'), ('loan_daily', 'tenure'), ('loan_daily', 'installment_num'), ('loan_daily', 'loan_amt'), ('loan_daily', 'due_amt'), ('loan_daily', 'paid_amt'), ('loan_daily', 'overdue_amt'), ('loan_daily', 'balance'), ('loan_daily', 'snapshot_date'), ('customer_attributes', 'Customer_ID'), ('customer_attributes', 'snapshot_date'), ('customer_attributes', 'Age'), ('customer_attributes', 'SSN'), ('customer_financials', 'Customer_ID'), ('customer_financials', 'snapshot_date'), ('customer_financials', 'Annual_Income'), ('customer_financials', 'Num_of_Loan'), ('customer_financials', 'Outstanding_Debt'), ('feature_clickstream', 'Customer_ID'), ('feature_clickstream', 'snapshot_date'), ('feature_clickstream', 'fe_1'), ('feature_clickstream', 'fe_2'), ('feature_clickstream', 'fe_3'), ('feature_clickstream', 'fe_4'), ('feature_clickstream', 'fe_5'), ('feature_clickstream', 'fe_6'), ('feature_clickstream', 'fe_7'), ('feature_clickstream', 'fe_8'), ('feature_clickstream', 'fe_9'), ('feature_clickstream', 'fe_10'), ('feature_clickstream', 'fe_11'), ('feature_clickstream', 'fe_12'), ('feature_clickstream', 'fe_13'), ('feature_clickstream', 'fe_14'), ('feature_clickstream', 'fe_15'), ('feature_clickstream', 'fe_16'), ('feature_clickstream', 'fe_17'), ('feature_clickstream', 'fe_18'), ('feature_clickstream', 'fe_19'), ('feature_clickstream', 'fe_20'))
SELECT r.table_name, r.column_name, c.column_name IS NOT NULL AS present, coalesce(c.data_type = 'VARCHAR', false) AS text_type
FROM req r LEFT JOIN information_schema.columns c ON c.table_name = r.table_name AND c.column_name = r.column_name
