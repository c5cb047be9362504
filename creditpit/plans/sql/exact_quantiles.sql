WITH v AS (
  SELECT 'Age' AS column_name, CAST((CASE WHEN (CASE WHEN regexp_full_match(regexp_replace(Age, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(Age, '[^0-9.\-]', '', 'g') AS DOUBLE) END) > -2147483649 AND (CASE WHEN regexp_full_match(regexp_replace(Age, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(Age, '[^0-9.\-]', '', 'g') AS DOUBLE) END) < 2147483648 THEN CAST(trunc((CASE WHEN regexp_full_match(regexp_replace(Age, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(Age, '[^0-9.\-]', '', 'g') AS DOUBLE) END)) AS INTEGER) END) AS DOUBLE) AS x FROM customer_attributes
  UNION ALL SELECT 'Num_of_Loan', (CASE WHEN regexp_full_match(regexp_replace(Num_of_Loan, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(Num_of_Loan, '[^0-9.\-]', '', 'g') AS DOUBLE) END) FROM customer_financials
  UNION ALL SELECT 'Annual_Income', (CASE WHEN regexp_full_match(regexp_replace(Annual_Income, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(Annual_Income, '[^0-9.\-]', '', 'g') AS DOUBLE) END) FROM customer_financials),
nn AS (SELECT column_name, x, row_number() OVER (PARTITION BY column_name ORDER BY x) AS rn, count(*) OVER (PARTITION BY column_name) AS n
       FROM v WHERE x IS NOT NULL),
cols(column_name) AS (VALUES ('Age'), ('Num_of_Loan'), ('Annual_Income')),
probs(probability) AS (VALUES (0.01), (0.25), (0.5), (0.75), (0.99)),
counts AS (SELECT column_name, count(*) AS n FROM v WHERE x IS NOT NULL GROUP BY column_name)
SELECT c.column_name, CAST(p.probability AS DOUBLE) AS probability, CAST(coalesce(k.n, 0) AS BIGINT) AS n,
  (SELECT min(x) FROM nn WHERE nn.column_name = c.column_name AND rn >= greatest(1, ceil(CAST(p.probability AS DECIMAL(18,6)) * nn.n))) AS value
FROM cols c CROSS JOIN probs p LEFT JOIN counts k ON k.column_name = c.column_name
