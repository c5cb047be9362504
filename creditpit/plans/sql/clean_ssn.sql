SELECT Customer_ID, snapshot_date, SSN AS SSN_raw, regexp_replace(SSN, '[^0-9\-]', '', 'g') AS SSN,
  CASE WHEN SSN IS NULL THEN NULL ELSE regexp_replace(SSN, '[^0-9\-]', '', 'g') = '' END AS is_empty FROM customer_attributes
