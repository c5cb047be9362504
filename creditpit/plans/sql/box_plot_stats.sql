WITH v AS (
  SELECT 'Age' AS column_name, CAST((CASE WHEN (CASE WHEN regexp_full_match(regexp_replace(Age, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(Age, '[^0-9.\-]', '', 'g') AS DOUBLE) END) > -2147483649 AND (CASE WHEN regexp_full_match(regexp_replace(Age, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(Age, '[^0-9.\-]', '', 'g') AS DOUBLE) END) < 2147483648 THEN CAST(trunc((CASE WHEN regexp_full_match(regexp_replace(Age, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(Age, '[^0-9.\-]', '', 'g') AS DOUBLE) END)) AS INTEGER) END) AS DOUBLE) AS x FROM customer_attributes
  UNION ALL SELECT 'Annual_Income', (CASE WHEN regexp_full_match(regexp_replace(Annual_Income, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(Annual_Income, '[^0-9.\-]', '', 'g') AS DOUBLE) END) FROM customer_financials),
q AS (SELECT column_name, count(x) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
      FROM v WHERE x IS NOT NULL GROUP BY column_name),
cols(column_name) AS (VALUES ('Age'), ('Annual_Income')),
f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT c.column_name, CAST(coalesce(f.n, 0) AS BIGINT) AS n, f.q1, f.median, f.q3, f.iqr,
  (SELECT min(x) FROM v WHERE v.column_name = c.column_name AND x BETWEEN f.lo AND f.hi) AS lower_whisker,
  (SELECT max(x) FROM v WHERE v.column_name = c.column_name AND x BETWEEN f.lo AND f.hi) AS upper_whisker,
  CASE WHEN f.n > 0 THEN CAST((SELECT count(*) FROM v WHERE v.column_name = c.column_name AND x IS NOT NULL AND (x < f.lo OR x > f.hi)) AS BIGINT) END AS outliers
FROM cols c LEFT JOIN f ON f.column_name = c.column_name
