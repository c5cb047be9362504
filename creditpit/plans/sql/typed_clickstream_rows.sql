SELECT Customer_ID, (CASE WHEN regexp_full_match(snapshot_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(snapshot_date AS DATE) END) AS snapshot_date, (CASE WHEN fe_1 = 'NaN' THEN CAST('NaN' AS DOUBLE) ELSE (CASE WHEN regexp_full_match(fe_1, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(fe_1 AS DOUBLE) END) END) AS fe_1, (CASE WHEN fe_2 = 'NaN' THEN CAST('NaN' AS DOUBLE) ELSE (CASE WHEN regexp_full_match(fe_2, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(fe_2 AS DOUBLE) END) END) AS fe_2, (CASE WHEN fe_3 = 'NaN' THEN CAST('NaN' AS DOUBLE) ELSE (CASE WHEN regexp_full_match(fe_3, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(fe_3 AS DOUBLE) END) END) AS fe_3, (CASE WHEN fe_4 = 'NaN' THEN CAST('NaN' AS DOUBLE) ELSE (CASE WHEN regexp_full_match(fe_4, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(fe_4 AS DOUBLE) END) END) AS fe_4, (CASE WHEN fe_5 = 'NaN' THEN CAST('NaN' AS DOUBLE) ELSE (CASE WHEN regexp_full_match(fe_5, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(fe_5 AS DOUBLE) END) END) AS fe_5, (CASE WHEN fe_6 = 'NaN' THEN CAST('NaN' AS DOUBLE) ELSE (CASE WHEN regexp_full_match(fe_6, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(fe_6 AS DOUBLE) END) END) AS fe_6, (CASE WHEN fe_7 = 'NaN' THEN CAST('NaN' AS DOUBLE) ELSE (CASE WHEN regexp_full_match(fe_7, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(fe_7 AS DOUBLE) END) END) AS fe_7, (CASE WHEN fe_8 = 'NaN' THEN CAST('NaN' AS DOUBLE) ELSE (CASE WHEN regexp_full_match(fe_8, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(fe_8 AS DOUBLE) END) END) AS fe_8, (CASE WHEN fe_9 = 'NaN' THEN CAST('NaN' AS DOUBLE) ELSE (CASE WHEN regexp_full_match(fe_9, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(fe_9 AS DOUBLE) END) END) AS fe_9, (CASE WHEN fe_10 = 'NaN' THEN CAST('NaN' AS DOUBLE) ELSE (CASE WHEN regexp_full_match(fe_10, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(fe_10 AS DOUBLE) END) END) AS fe_10, (CASE WHEN fe_11 = 'NaN' THEN CAST('NaN' AS DOUBLE) ELSE (CASE WHEN regexp_full_match(fe_11, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(fe_11 AS DOUBLE) END) END) AS fe_11, (CASE WHEN fe_12 = 'NaN' THEN CAST('NaN' AS DOUBLE) ELSE (CASE WHEN regexp_full_match(fe_12, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(fe_12 AS DOUBLE) END) END) AS fe_12, (CASE WHEN fe_13 = 'NaN' THEN CAST('NaN' AS DOUBLE) ELSE (CASE WHEN regexp_full_match(fe_13, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(fe_13 AS DOUBLE) END) END) AS fe_13, (CASE WHEN fe_14 = 'NaN' THEN CAST('NaN' AS DOUBLE) ELSE (CASE WHEN regexp_full_match(fe_14, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(fe_14 AS DOUBLE) END) END) AS fe_14, (CASE WHEN fe_15 = 'NaN' THEN CAST('NaN' AS DOUBLE) ELSE (CASE WHEN regexp_full_match(fe_15, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(fe_15 AS DOUBLE) END) END) AS fe_15, (CASE WHEN fe_16 = 'NaN' THEN CAST('NaN' AS DOUBLE) ELSE (CASE WHEN regexp_full_match(fe_16, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(fe_16 AS DOUBLE) END) END) AS fe_16, (CASE WHEN fe_17 = 'NaN' THEN CAST('NaN' AS DOUBLE) ELSE (CASE WHEN regexp_full_match(fe_17, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(fe_17 AS DOUBLE) END) END) AS fe_17, (CASE WHEN fe_18 = 'NaN' THEN CAST('NaN' AS DOUBLE) ELSE (CASE WHEN regexp_full_match(fe_18, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(fe_18 AS DOUBLE) END) END) AS fe_18, (CASE WHEN fe_19 = 'NaN' THEN CAST('NaN' AS DOUBLE) ELSE (CASE WHEN regexp_full_match(fe_19, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(fe_19 AS DOUBLE) END) END) AS fe_19, (CASE WHEN fe_20 = 'NaN' THEN CAST('NaN' AS DOUBLE) ELSE (CASE WHEN regexp_full_match(fe_20, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(fe_20 AS DOUBLE) END) END) AS fe_20 FROM feature_clickstream
