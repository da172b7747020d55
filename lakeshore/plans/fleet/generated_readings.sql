-- Plain SQL for DuckDB over the raw tables registered as views by name.
-- Seeded readings for every registered car and each of 10 ticks from
-- 2024-05-06 00:00 UTC, seed 7: MD5 of 'seed|car|tick|field', first 32 bits.
WITH cars AS (
  SELECT DISTINCT car_id FROM car_fleet WHERE car_id IS NOT NULL
),
ticks AS (
  SELECT CAST(range AS INTEGER) AS tick FROM range(10)
),
keyed AS (
  SELECT car_id, tick, concat_ws('|', '7', CAST(car_id AS VARCHAR), CAST(tick AS VARCHAR)) AS k FROM cars, ticks
)
SELECT concat_ws('-', '7', CAST(car_id AS VARCHAR), CAST(tick AS VARCHAR)) AS event_id,
       make_timestamp(CAST(1714953600000000 + tick * 1000000 AS BIGINT)) AS "current_time",
       car_id,
       CAST(CAST(('0x' || substr(md5(k || '|rpm'), 1, 8)) AS BIGINT) % 8000 AS INTEGER) AS rpm,
       CAST(1 + CAST(('0x' || substr(md5(k || '|gear'), 1, 8)) AS BIGINT) % 7 AS INTEGER) AS gear,
       CAST(CAST(('0x' || substr(md5(k || '|speed'), 1, 8)) AS BIGINT) % 200 AS INTEGER) AS speed
FROM keyed
