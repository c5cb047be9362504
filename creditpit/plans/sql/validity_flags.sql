SELECT 'attributes' AS source, Customer_ID, snapshot_date,
  ((CASE WHEN (CASE WHEN regexp_full_match(regexp_replace(Age, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(Age, '[^0-9.\-]', '', 'g') AS DOUBLE) END) > -2147483649 AND (CASE WHEN regexp_full_match(regexp_replace(Age, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(Age, '[^0-9.\-]', '', 'g') AS DOUBLE) END) < 2147483648 THEN CAST(trunc((CASE WHEN regexp_full_match(regexp_replace(Age, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(Age, '[^0-9.\-]', '', 'g') AS DOUBLE) END)) AS INTEGER) END) IS NULL OR (CASE WHEN (CASE WHEN regexp_full_match(regexp_replace(Age, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(Age, '[^0-9.\-]', '', 'g') AS DOUBLE) END) > -2147483649 AND (CASE WHEN regexp_full_match(regexp_replace(Age, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(Age, '[^0-9.\-]', '', 'g') AS DOUBLE) END) < 2147483648 THEN CAST(trunc((CASE WHEN regexp_full_match(regexp_replace(Age, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(Age, '[^0-9.\-]', '', 'g') AS DOUBLE) END)) AS INTEGER) END) < 18 OR (CASE WHEN (CASE WHEN regexp_full_match(regexp_replace(Age, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(Age, '[^0-9.\-]', '', 'g') AS DOUBLE) END) > -2147483649 AND (CASE WHEN regexp_full_match(regexp_replace(Age, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(Age, '[^0-9.\-]', '', 'g') AS DOUBLE) END) < 2147483648 THEN CAST(trunc((CASE WHEN regexp_full_match(regexp_replace(Age, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(Age, '[^0-9.\-]', '', 'g') AS DOUBLE) END)) AS INTEGER) END) > 100) AS age_invalid,
  CAST(NULL AS BOOLEAN) AS loans_invalid, CAST(NULL AS BOOLEAN) AS income_invalid FROM customer_attributes
UNION ALL
SELECT 'financials', Customer_ID, snapshot_date, CAST(NULL AS BOOLEAN),
  ((CASE WHEN regexp_full_match(regexp_replace(Num_of_Loan, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(Num_of_Loan, '[^0-9.\-]', '', 'g') AS DOUBLE) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(Num_of_Loan, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(Num_of_Loan, '[^0-9.\-]', '', 'g') AS DOUBLE) END) < 0 OR (CASE WHEN regexp_full_match(regexp_replace(Num_of_Loan, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(Num_of_Loan, '[^0-9.\-]', '', 'g') AS DOUBLE) END) > 50),
  ((CASE WHEN regexp_full_match(regexp_replace(Annual_Income, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(Annual_Income, '[^0-9.\-]', '', 'g') AS DOUBLE) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(Annual_Income, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(Annual_Income, '[^0-9.\-]', '', 'g') AS DOUBLE) END) < 0) FROM customer_financials
