WITH attr_scrubbed AS (
  SELECT Customer_ID, snapshot_date, Name, (CASE WHEN (CASE WHEN regexp_full_match(regexp_replace(Age, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(Age, '[^0-9.\-]', '', 'g') AS DOUBLE) END) > -2147483649 AND (CASE WHEN regexp_full_match(regexp_replace(Age, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(Age, '[^0-9.\-]', '', 'g') AS DOUBLE) END) < 2147483648 THEN CAST(trunc((CASE WHEN regexp_full_match(regexp_replace(Age, '[^0-9.\-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(Age, '[^0-9.\-]', '', 'g') AS DOUBLE) END)) AS INTEGER) END) AS age, regexp_replace(SSN, '[^0-9\-]', '', 'g') AS SSN, Occupation FROM customer_attributes),
attr_median AS (SELECT (SELECT min(x) FROM (SELECT x, row_number() OVER (ORDER BY x) AS rn, count(*) OVER () AS n
        FROM (SELECT age AS x FROM attr_scrubbed) WHERE x IS NOT NULL) WHERE rn >= greatest(1, ceil(CAST(0.5 AS DECIMAL(18,6)) * n))) AS m),
attr_repaired AS (
  SELECT Customer_ID, (CASE WHEN regexp_full_match(snapshot_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(snapshot_date AS DATE) END) AS snapshot_date, Name,
         CAST(CASE WHEN age IS NULL OR age < 18 OR age > 100 THEN (SELECT m FROM attr_median) ELSE age END AS DOUBLE) AS Age,
         SSN, Occupation FROM attr_scrubbed)
SELECT Customer_ID, snapshot_date, age AS age_clean, CAST((SELECT m FROM attr_median) AS DOUBLE) AS median_age,
  CAST(CASE WHEN age IS NULL OR age < 18 OR age > 100 THEN (SELECT m FROM attr_median) ELSE age END AS DOUBLE) AS Age
FROM attr_scrubbed
