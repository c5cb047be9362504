SELECT 'Occupation' AS column_name, Occupation AS value, CAST(count(*) AS BIGINT) AS rows FROM customer_attributes WHERE Occupation IS NOT NULL GROUP BY Occupation
UNION ALL
SELECT 'Credit_Mix', Credit_Mix, CAST(count(*) AS BIGINT) FROM customer_financials WHERE Credit_Mix IS NOT NULL GROUP BY Credit_Mix
