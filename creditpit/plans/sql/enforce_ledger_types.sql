SELECT loan_id, Customer_ID, (CASE WHEN regexp_full_match(loan_start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(loan_start_date AS DATE) END) AS loan_start_date, (CASE WHEN (CASE WHEN regexp_full_match(tenure, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(tenure AS DOUBLE) END) > -2147483649 AND (CASE WHEN regexp_full_match(tenure, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(tenure AS DOUBLE) END) < 2147483648 THEN CAST(trunc((CASE WHEN regexp_full_match(tenure, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(tenure AS DOUBLE) END)) AS INTEGER) END) AS tenure,
  (CASE WHEN (CASE WHEN regexp_full_match(installment_num, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(installment_num AS DOUBLE) END) > -2147483649 AND (CASE WHEN regexp_full_match(installment_num, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(installment_num AS DOUBLE) END) < 2147483648 THEN CAST(trunc((CASE WHEN regexp_full_match(installment_num, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(installment_num AS DOUBLE) END)) AS INTEGER) END) AS installment_num, (CASE WHEN regexp_full_match(loan_amt, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(loan_amt AS DOUBLE) END) AS loan_amt, (CASE WHEN regexp_full_match(due_amt, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(due_amt AS DOUBLE) END) AS due_amt, (CASE WHEN regexp_full_match(paid_amt, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(paid_amt AS DOUBLE) END) AS paid_amt, (CASE WHEN regexp_full_match(overdue_amt, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(overdue_amt AS DOUBLE) END) AS overdue_amt, (CASE WHEN regexp_full_match(balance, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(balance AS DOUBLE) END) AS balance, (CASE WHEN regexp_full_match(snapshot_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(snapshot_date AS DATE) END) AS snapshot_date
FROM loan_daily
