WITH RECURSIVE ids AS (
  SELECT Customer_ID AS id FROM loan_daily UNION SELECT Customer_ID FROM customer_attributes
  UNION SELECT Customer_ID FROM customer_financials UNION SELECT Customer_ID FROM feature_clickstream),
shared AS (
  SELECT id, 'id ' || trim(id, ' ') AS value FROM ids WHERE id IS NOT NULL
  UNION SELECT Customer_ID, 'number ' || regexp_replace(SSN, '[^0-9\-]', '', 'g') FROM customer_attributes
  WHERE Customer_ID IS NOT NULL AND regexp_full_match(regexp_replace(SSN, '[^0-9\-]', '', 'g'), '[0-9]{3}-[0-9]{2}-[0-9]{4}')),
links AS (SELECT DISTINCT a.id AS a, b.id AS b FROM shared a JOIN shared b USING (value)),
reached AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON l.a = r.b)
SELECT a AS Customer_ID, min(b) AS person_id, count(*) AS ids FROM reached GROUP BY 1
