WITH silver_loans AS (
  SELECT loan_id, Customer_ID, loan_start_date, tenure, installment_num, loan_amt, due_amt, paid_amt, overdue_amt, balance, snapshot_date FROM (
    SELECT *, row_number() OVER (PARTITION BY Customer_ID, snapshot_date, loan_id
                                 ORDER BY loan_start_date ASC NULLS LAST, tenure ASC NULLS LAST, installment_num ASC NULLS LAST, loan_amt ASC NULLS LAST, due_amt ASC NULLS LAST, paid_amt ASC NULLS LAST, overdue_amt ASC NULLS LAST, balance ASC NULLS LAST) AS rn
    FROM (SELECT loan_id, Customer_ID, (CASE WHEN regexp_full_match(loan_start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(loan_start_date AS DATE) END) AS loan_start_date,
                 (CASE WHEN regexp_full_match(regexp_replace(tenure, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(tenure, '[^0-9.\-]', '', 'g') AS DOUBLE) END) AS tenure, (CASE WHEN regexp_full_match(regexp_replace(installment_num, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(installment_num, '[^0-9.\-]', '', 'g') AS DOUBLE) END) AS installment_num, (CASE WHEN regexp_full_match(regexp_replace(loan_amt, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(loan_amt, '[^0-9.\-]', '', 'g') AS DOUBLE) END) AS loan_amt, (CASE WHEN regexp_full_match(regexp_replace(due_amt, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(due_amt, '[^0-9.\-]', '', 'g') AS DOUBLE) END) AS due_amt, (CASE WHEN regexp_full_match(regexp_replace(paid_amt, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(paid_amt, '[^0-9.\-]', '', 'g') AS DOUBLE) END) AS paid_amt, (CASE WHEN regexp_full_match(regexp_replace(overdue_amt, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(overdue_amt, '[^0-9.\-]', '', 'g') AS DOUBLE) END) AS overdue_amt, (CASE WHEN regexp_full_match(regexp_replace(balance, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(balance, '[^0-9.\-]', '', 'g') AS DOUBLE) END) AS balance, (CASE WHEN regexp_full_match(snapshot_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(snapshot_date AS DATE) END) AS snapshot_date
          FROM loan_daily) t
    WHERE Customer_ID IS NOT NULL AND snapshot_date IS NOT NULL) d
  WHERE rn = 1),
fin AS (SELECT Customer_ID, snapshot_date, Annual_Income, Outstanding_Debt FROM (
  SELECT *, row_number() OVER (PARTITION BY Customer_ID, snapshot_date ORDER BY Annual_Income ASC NULLS LAST, Outstanding_Debt ASC NULLS LAST) AS rn
  FROM (SELECT Customer_ID, (CASE WHEN regexp_full_match(snapshot_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(snapshot_date AS DATE) END) AS snapshot_date,
          CASE WHEN (CASE WHEN regexp_full_match(regexp_replace(Annual_Income, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(Annual_Income, '[^0-9.\-]', '', 'g') AS DOUBLE) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(Annual_Income, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(Annual_Income, '[^0-9.\-]', '', 'g') AS DOUBLE) END) < 0 THEN 0.0 ELSE (CASE WHEN regexp_full_match(regexp_replace(Annual_Income, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(Annual_Income, '[^0-9.\-]', '', 'g') AS DOUBLE) END) END AS Annual_Income,
          (CASE WHEN regexp_full_match(regexp_replace(Outstanding_Debt, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(Outstanding_Debt, '[^0-9.\-]', '', 'g') AS DOUBLE) END) AS Outstanding_Debt FROM customer_financials) t
  WHERE Customer_ID IS NOT NULL AND snapshot_date IS NOT NULL) WHERE rn = 1),
keys AS (SELECT DISTINCT Customer_ID, snapshot_date FROM silver_loans),
u AS (SELECT Customer_ID, snapshot_date, 1 AS tag, NULL AS Outstanding_Debt, NULL AS Annual_Income FROM keys
      UNION ALL SELECT Customer_ID, snapshot_date, 0, Outstanding_Debt, Annual_Income FROM fin),
filled AS (SELECT Customer_ID, snapshot_date, tag, last_value(Outstanding_Debt IGNORE NULLS) OVER w AS Outstanding_Debt,
           last_value(Annual_Income IGNORE NULLS) OVER w AS Annual_Income FROM u
  WINDOW w AS (PARTITION BY Customer_ID ORDER BY snapshot_date, tag ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
dti AS (SELECT l.Customer_ID, l.snapshot_date, l.loan_id, f.Outstanding_Debt, f.Annual_Income,
         f.Outstanding_Debt / (f.Annual_Income + 1) AS Debt_to_Income
  FROM silver_loans l JOIN filled f ON f.tag = 1 AND f.Customer_ID = l.Customer_ID AND f.snapshot_date = l.snapshot_date),
g AS (SELECT Customer_ID, loan_id, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date FROM dti WHERE loan_id IS NOT NULL GROUP BY 1, 2)
SELECT g.Customer_ID, g.loan_id, g.first_date, g.last_date,
  (SELECT max(d.Debt_to_Income) FROM dti d WHERE d.Customer_ID = g.Customer_ID AND d.loan_id = g.loan_id AND d.snapshot_date = g.first_date) AS dti_first,
  (SELECT max(d.Debt_to_Income) FROM dti d WHERE d.Customer_ID = g.Customer_ID AND d.loan_id = g.loan_id AND d.snapshot_date = g.last_date) AS dti_last
FROM g
