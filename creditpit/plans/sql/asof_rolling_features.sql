WITH silver_loans AS (
  SELECT loan_id, Customer_ID, loan_start_date, tenure, installment_num, loan_amt, due_amt, paid_amt, overdue_amt, balance, snapshot_date FROM (
    SELECT *, row_number() OVER (PARTITION BY Customer_ID, snapshot_date, loan_id
                                 ORDER BY loan_start_date ASC NULLS LAST, tenure ASC NULLS LAST, installment_num ASC NULLS LAST, loan_amt ASC NULLS LAST, due_amt ASC NULLS LAST, paid_amt ASC NULLS LAST, overdue_amt ASC NULLS LAST, balance ASC NULLS LAST) AS rn
    FROM (SELECT loan_id, Customer_ID, (CASE WHEN regexp_full_match(loan_start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(loan_start_date AS DATE) END) AS loan_start_date,
                 (CASE WHEN regexp_full_match(regexp_replace(tenure, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(tenure, '[^0-9.\-]', '', 'g') AS DOUBLE) END) AS tenure, (CASE WHEN regexp_full_match(regexp_replace(installment_num, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(installment_num, '[^0-9.\-]', '', 'g') AS DOUBLE) END) AS installment_num, (CASE WHEN regexp_full_match(regexp_replace(loan_amt, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(loan_amt, '[^0-9.\-]', '', 'g') AS DOUBLE) END) AS loan_amt, (CASE WHEN regexp_full_match(regexp_replace(due_amt, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(due_amt, '[^0-9.\-]', '', 'g') AS DOUBLE) END) AS due_amt, (CASE WHEN regexp_full_match(regexp_replace(paid_amt, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(paid_amt, '[^0-9.\-]', '', 'g') AS DOUBLE) END) AS paid_amt, (CASE WHEN regexp_full_match(regexp_replace(overdue_amt, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(overdue_amt, '[^0-9.\-]', '', 'g') AS DOUBLE) END) AS overdue_amt, (CASE WHEN regexp_full_match(regexp_replace(balance, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(balance, '[^0-9.\-]', '', 'g') AS DOUBLE) END) AS balance, (CASE WHEN regexp_full_match(snapshot_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(snapshot_date AS DATE) END) AS snapshot_date
          FROM loan_daily) t
    WHERE Customer_ID IS NOT NULL AND snapshot_date IS NOT NULL) d
  WHERE rn = 1),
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
u AS (SELECT Customer_ID, snapshot_date, 1 AS tag, NULL AS fe_1_sum_90d, NULL AS fe_1_avg_90d, NULL AS fe_2_sum_90d, NULL AS fe_2_avg_90d, NULL AS fe_3_sum_90d, NULL AS fe_3_avg_90d, NULL AS fe_4_sum_90d, NULL AS fe_4_avg_90d, NULL AS fe_5_sum_90d, NULL AS fe_5_avg_90d, NULL AS fe_6_sum_90d, NULL AS fe_6_avg_90d, NULL AS fe_7_sum_90d, NULL AS fe_7_avg_90d, NULL AS fe_8_sum_90d, NULL AS fe_8_avg_90d, NULL AS fe_9_sum_90d, NULL AS fe_9_avg_90d, NULL AS fe_10_sum_90d, NULL AS fe_10_avg_90d, NULL AS fe_11_sum_90d, NULL AS fe_11_avg_90d, NULL AS fe_12_sum_90d, NULL AS fe_12_avg_90d, NULL AS fe_13_sum_90d, NULL AS fe_13_avg_90d, NULL AS fe_14_sum_90d, NULL AS fe_14_avg_90d, NULL AS fe_15_sum_90d, NULL AS fe_15_avg_90d, NULL AS fe_16_sum_90d, NULL AS fe_16_avg_90d, NULL AS fe_17_sum_90d, NULL AS fe_17_avg_90d, NULL AS fe_18_sum_90d, NULL AS fe_18_avg_90d, NULL AS fe_19_sum_90d, NULL AS fe_19_avg_90d, NULL AS fe_20_sum_90d, NULL AS fe_20_avg_90d FROM keys
      UNION ALL SELECT Customer_ID, snapshot_date, 0, fe_1_sum_90d, fe_1_avg_90d, fe_2_sum_90d, fe_2_avg_90d, fe_3_sum_90d, fe_3_avg_90d, fe_4_sum_90d, fe_4_avg_90d, fe_5_sum_90d, fe_5_avg_90d, fe_6_sum_90d, fe_6_avg_90d, fe_7_sum_90d, fe_7_avg_90d, fe_8_sum_90d, fe_8_avg_90d, fe_9_sum_90d, fe_9_avg_90d, fe_10_sum_90d, fe_10_avg_90d, fe_11_sum_90d, fe_11_avg_90d, fe_12_sum_90d, fe_12_avg_90d, fe_13_sum_90d, fe_13_avg_90d, fe_14_sum_90d, fe_14_avg_90d, fe_15_sum_90d, fe_15_avg_90d, fe_16_sum_90d, fe_16_avg_90d, fe_17_sum_90d, fe_17_avg_90d, fe_18_sum_90d, fe_18_avg_90d, fe_19_sum_90d, fe_19_avg_90d, fe_20_sum_90d, fe_20_avg_90d FROM rolled),
filled AS (SELECT Customer_ID, snapshot_date, tag, coalesce(last_value(fe_1_sum_90d IGNORE NULLS) OVER w, 0.0) AS fe_1_sum_90d, coalesce(last_value(fe_1_avg_90d IGNORE NULLS) OVER w, 0.0) AS fe_1_avg_90d, coalesce(last_value(fe_2_sum_90d IGNORE NULLS) OVER w, 0.0) AS fe_2_sum_90d, coalesce(last_value(fe_2_avg_90d IGNORE NULLS) OVER w, 0.0) AS fe_2_avg_90d, coalesce(last_value(fe_3_sum_90d IGNORE NULLS) OVER w, 0.0) AS fe_3_sum_90d, coalesce(last_value(fe_3_avg_90d IGNORE NULLS) OVER w, 0.0) AS fe_3_avg_90d, coalesce(last_value(fe_4_sum_90d IGNORE NULLS) OVER w, 0.0) AS fe_4_sum_90d, coalesce(last_value(fe_4_avg_90d IGNORE NULLS) OVER w, 0.0) AS fe_4_avg_90d, coalesce(last_value(fe_5_sum_90d IGNORE NULLS) OVER w, 0.0) AS fe_5_sum_90d, coalesce(last_value(fe_5_avg_90d IGNORE NULLS) OVER w, 0.0) AS fe_5_avg_90d, coalesce(last_value(fe_6_sum_90d IGNORE NULLS) OVER w, 0.0) AS fe_6_sum_90d, coalesce(last_value(fe_6_avg_90d IGNORE NULLS) OVER w, 0.0) AS fe_6_avg_90d, coalesce(last_value(fe_7_sum_90d IGNORE NULLS) OVER w, 0.0) AS fe_7_sum_90d, coalesce(last_value(fe_7_avg_90d IGNORE NULLS) OVER w, 0.0) AS fe_7_avg_90d, coalesce(last_value(fe_8_sum_90d IGNORE NULLS) OVER w, 0.0) AS fe_8_sum_90d, coalesce(last_value(fe_8_avg_90d IGNORE NULLS) OVER w, 0.0) AS fe_8_avg_90d, coalesce(last_value(fe_9_sum_90d IGNORE NULLS) OVER w, 0.0) AS fe_9_sum_90d, coalesce(last_value(fe_9_avg_90d IGNORE NULLS) OVER w, 0.0) AS fe_9_avg_90d, coalesce(last_value(fe_10_sum_90d IGNORE NULLS) OVER w, 0.0) AS fe_10_sum_90d, coalesce(last_value(fe_10_avg_90d IGNORE NULLS) OVER w, 0.0) AS fe_10_avg_90d, coalesce(last_value(fe_11_sum_90d IGNORE NULLS) OVER w, 0.0) AS fe_11_sum_90d, coalesce(last_value(fe_11_avg_90d IGNORE NULLS) OVER w, 0.0) AS fe_11_avg_90d, coalesce(last_value(fe_12_sum_90d IGNORE NULLS) OVER w, 0.0) AS fe_12_sum_90d, coalesce(last_value(fe_12_avg_90d IGNORE NULLS) OVER w, 0.0) AS fe_12_avg_90d, coalesce(last_value(fe_13_sum_90d IGNORE NULLS) OVER w, 0.0) AS fe_13_sum_90d, coalesce(last_value(fe_13_avg_90d IGNORE NULLS) OVER w, 0.0) AS fe_13_avg_90d, coalesce(last_value(fe_14_sum_90d IGNORE NULLS) OVER w, 0.0) AS fe_14_sum_90d, coalesce(last_value(fe_14_avg_90d IGNORE NULLS) OVER w, 0.0) AS fe_14_avg_90d, coalesce(last_value(fe_15_sum_90d IGNORE NULLS) OVER w, 0.0) AS fe_15_sum_90d, coalesce(last_value(fe_15_avg_90d IGNORE NULLS) OVER w, 0.0) AS fe_15_avg_90d, coalesce(last_value(fe_16_sum_90d IGNORE NULLS) OVER w, 0.0) AS fe_16_sum_90d, coalesce(last_value(fe_16_avg_90d IGNORE NULLS) OVER w, 0.0) AS fe_16_avg_90d, coalesce(last_value(fe_17_sum_90d IGNORE NULLS) OVER w, 0.0) AS fe_17_sum_90d, coalesce(last_value(fe_17_avg_90d IGNORE NULLS) OVER w, 0.0) AS fe_17_avg_90d, coalesce(last_value(fe_18_sum_90d IGNORE NULLS) OVER w, 0.0) AS fe_18_sum_90d, coalesce(last_value(fe_18_avg_90d IGNORE NULLS) OVER w, 0.0) AS fe_18_avg_90d, coalesce(last_value(fe_19_sum_90d IGNORE NULLS) OVER w, 0.0) AS fe_19_sum_90d, coalesce(last_value(fe_19_avg_90d IGNORE NULLS) OVER w, 0.0) AS fe_19_avg_90d, coalesce(last_value(fe_20_sum_90d IGNORE NULLS) OVER w, 0.0) AS fe_20_sum_90d, coalesce(last_value(fe_20_avg_90d IGNORE NULLS) OVER w, 0.0) AS fe_20_avg_90d FROM u
  WINDOW w AS (PARTITION BY Customer_ID ORDER BY snapshot_date, tag ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT l.Customer_ID, l.snapshot_date, l.loan_id, f.fe_1_sum_90d, f.fe_1_avg_90d, f.fe_2_sum_90d, f.fe_2_avg_90d, f.fe_3_sum_90d, f.fe_3_avg_90d, f.fe_4_sum_90d, f.fe_4_avg_90d, f.fe_5_sum_90d, f.fe_5_avg_90d, f.fe_6_sum_90d, f.fe_6_avg_90d, f.fe_7_sum_90d, f.fe_7_avg_90d, f.fe_8_sum_90d, f.fe_8_avg_90d, f.fe_9_sum_90d, f.fe_9_avg_90d, f.fe_10_sum_90d, f.fe_10_avg_90d, f.fe_11_sum_90d, f.fe_11_avg_90d, f.fe_12_sum_90d, f.fe_12_avg_90d, f.fe_13_sum_90d, f.fe_13_avg_90d, f.fe_14_sum_90d, f.fe_14_avg_90d, f.fe_15_sum_90d, f.fe_15_avg_90d, f.fe_16_sum_90d, f.fe_16_avg_90d, f.fe_17_sum_90d, f.fe_17_avg_90d, f.fe_18_sum_90d, f.fe_18_avg_90d, f.fe_19_sum_90d, f.fe_19_avg_90d, f.fe_20_sum_90d, f.fe_20_avg_90d
FROM silver_loans l JOIN filled f ON f.tag = 1 AND f.Customer_ID = l.Customer_ID AND f.snapshot_date = l.snapshot_date
