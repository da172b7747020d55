-- Plain SQL for DuckDB over the raw tables registered as views by name.
-- Enriched readings that break the speed, rpm or gear rule.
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
models AS (
  SELECT * FROM (VALUES (1, 'Mazda', '3'), (2, 'Mazda', '6'), (3, 'Toyota', 'Corolla'), (4, 'Hyundai', 'i20'),
                        (5, 'Kia', 'Sportage'), (6, 'Kia', 'Rio'), (7, 'Kia', 'Picanto')) AS m(modelId, carBrand, carModel)
),
colors AS (
  SELECT * FROM (VALUES (1, 'Black'), (2, 'Red'), (3, 'Gray'), (4, 'White'), (5, 'Green'), (6, 'Blue'), (7, 'Pink')) AS c(colorId, colorName)
),
marked AS (
  SELECT r.event_id AS eventId, r.car_id AS carId, f.driver_id, m.carBrand, m.carModel, c.colorName,
         r.speed, r.rpm, r.gear, round(r.speed / 30.0) AS expectedGear,
         f.car_id IS NOT NULL AS car_found, m.modelId IS NOT NULL AS model_found, c.colorId IS NOT NULL AS color_found
  FROM readings r
  LEFT JOIN car_fleet f ON CAST(r.car_id AS BIGINT) = f.car_id
  LEFT JOIN models m ON f.model_id = m.modelId
  LEFT JOIN colors c ON f.color_id = c.colorId
),
enriched AS (
  SELECT eventId, carId, driver_id, carBrand, carModel, colorName, speed, rpm, gear, expectedGear FROM marked
),
alerts AS (
  SELECT * FROM enriched WHERE speed > 120 OR rpm > 6000 OR expectedGear <> gear
)
SELECT * FROM alerts
