WITH a AS (SELECT DISTINCT Customer_ID, (CASE WHEN regexp_full_match(snapshot_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(snapshot_date AS DATE) END) AS d FROM customer_attributes WHERE Customer_ID IS NOT NULL AND (CASE WHEN regexp_full_match(snapshot_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(snapshot_date AS DATE) END) IS NOT NULL),
f AS (SELECT DISTINCT Customer_ID, (CASE WHEN regexp_full_match(snapshot_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(snapshot_date AS DATE) END) AS d FROM customer_financials WHERE Customer_ID IS NOT NULL AND (CASE WHEN regexp_full_match(snapshot_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(snapshot_date AS DATE) END) IS NOT NULL)
SELECT 'attributes_only' AS side, CAST((SELECT count(*) FROM a ANTI JOIN f USING (Customer_ID, d)) AS BIGINT) AS keys
UNION ALL SELECT 'financials_only', CAST((SELECT count(*) FROM f ANTI JOIN a USING (Customer_ID, d)) AS BIGINT)
UNION ALL SELECT 'both', CAST((SELECT count(*) FROM a SEMI JOIN f USING (Customer_ID, d)) AS BIGINT)
