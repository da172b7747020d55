-- Plain SQL for DuckDB over the raw tables registered as views by name.
-- The six text fields of every trip on each distinct (page offset, body).
WITH pages AS (
  SELECT DISTINCT page_offset, body FROM taxi_pages
),
elements AS (
  SELECT unnest(json_extract(body, '$[*]')) AS e
  FROM pages WHERE json_valid(body) AND json_type(body) = 'ARRAY'
)
SELECT CASE WHEN json_type(e, '$.vendorid') = 'VARCHAR' THEN json_extract_string(e, '$.vendorid') WHEN json_type(e, '$.vendorid') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract_string(e, '$.vendorid') END AS vendorid, CASE WHEN json_type(e, '$.lpep_pickup_datetime') = 'VARCHAR' THEN json_extract_string(e, '$.lpep_pickup_datetime') WHEN json_type(e, '$.lpep_pickup_datetime') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract_string(e, '$.lpep_pickup_datetime') END AS lpep_pickup_datetime, CASE WHEN json_type(e, '$.lpep_dropoff_datetime') = 'VARCHAR' THEN json_extract_string(e, '$.lpep_dropoff_datetime') WHEN json_type(e, '$.lpep_dropoff_datetime') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract_string(e, '$.lpep_dropoff_datetime') END AS lpep_dropoff_datetime,
       CASE WHEN json_type(e, '$.store_and_fwd_flag') = 'VARCHAR' THEN json_extract_string(e, '$.store_and_fwd_flag') WHEN json_type(e, '$.store_and_fwd_flag') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract_string(e, '$.store_and_fwd_flag') END AS store_and_fwd_flag, CASE WHEN json_type(e, '$.ratecodeid') = 'VARCHAR' THEN json_extract_string(e, '$.ratecodeid') WHEN json_type(e, '$.ratecodeid') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract_string(e, '$.ratecodeid') END AS ratecodeid, CASE WHEN json_type(e, '$.pickup_longitude') = 'VARCHAR' THEN json_extract_string(e, '$.pickup_longitude') WHEN json_type(e, '$.pickup_longitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract_string(e, '$.pickup_longitude') END AS pickup_longitude
FROM elements
