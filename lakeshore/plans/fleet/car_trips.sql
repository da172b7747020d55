-- Plain SQL for DuckDB over the raw tables registered as views by name.
-- Trips: runs of a car's moments without a pause of more than 30 minutes.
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
),
moments AS (
  SELECT car_id, "current_time" AS moment, max(speed) AS speed FROM readings
  WHERE car_id IS NOT NULL AND "current_time" IS NOT NULL AND speed IS NOT NULL GROUP BY ALL
),
steps AS (
  SELECT *, epoch_us(moment) - epoch_us(lag(moment) OVER w) AS pause, speed::HUGEINT + lag(speed) OVER w AS speeds
  FROM moments WINDOW w AS (PARTITION BY car_id ORDER BY moment)
),
numbered AS (
  SELECT *, count(*) FILTER (WHERE pause > 1800000000) OVER (PARTITION BY car_id ORDER BY moment) AS trip FROM steps
)
SELECT car_id, min(moment) AS started_at, max(moment) AS ended_at, count(*) AS moments, max(speed) AS top_speed,
       coalesce(sum(speeds * pause) FILTER (WHERE pause <= 1800000000), 0)::DOUBLE / 7200000000 AS distance_km
FROM numbered GROUP BY car_id, trip
