-- Plain SQL for DuckDB over the raw tables registered as views by name.
-- Messages whose decoded reading has no readable field.
WITH messages AS (
  SELECT "offset", "timestamp", decode(value) AS value_text,
         CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS j
  FROM sensor_messages
),
decoded AS (
  SELECT "offset", "timestamp", value_text,
         CASE WHEN json_type(j, '$.event_id') = 'VARCHAR' THEN json_extract_string(j, '$.event_id') END AS event_id,
         CASE WHEN json_type(j, '$.current_time') = 'VARCHAR'
              THEN timezone('UTC', TRY_CAST(json_extract_string(j, '$.current_time') AS TIMESTAMPTZ)) END AS "current_time",
         CASE WHEN json_type(j, '$.car_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.car_id') AS INTEGER) END AS car_id,
         CASE WHEN json_type(j, '$.rpm') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.rpm') AS INTEGER) END AS rpm,
         CASE WHEN json_type(j, '$.gear') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.gear') AS INTEGER) END AS gear,
         CASE WHEN json_type(j, '$.speed') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.speed') AS INTEGER) END AS speed
  FROM messages
),
readings AS (
  SELECT event_id, "current_time", car_id, rpm, gear, speed FROM decoded
)
SELECT "offset", timezone('UTC', "timestamp") AS "timestamp", value_text FROM decoded
WHERE event_id IS NULL AND "current_time" IS NULL AND car_id IS NULL AND rpm IS NULL AND gear IS NULL AND speed IS NULL
