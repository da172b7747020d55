-- Plain SQL for DuckDB over the raw tables registered as views by name.
-- Distinct typed flights in both feeds.
WITH typed_flights AS (
  SELECT CASE WHEN regexp_full_match(DayofMonth, '\s*[+-]?(\d+\.?\d*|\.\d+)\s*') THEN TRY_CAST(trunc(TRY_CAST(regexp_extract(DayofMonth, '[+-]?(\d+\.?\d*|\.\d+)', 0) AS DECIMAL(38,6))) AS INTEGER) END AS day_of_month,
         CASE WHEN regexp_full_match(DayOfWeek, '\s*[+-]?(\d+\.?\d*|\.\d+)\s*') THEN TRY_CAST(trunc(TRY_CAST(regexp_extract(DayOfWeek, '[+-]?(\d+\.?\d*|\.\d+)', 0) AS DECIMAL(38,6))) AS INTEGER) END AS day_of_week,
         Carrier AS carrier,
         CASE WHEN regexp_full_match(OriginAirportID, '\s*[+-]?(\d+\.?\d*|\.\d+)\s*') THEN TRY_CAST(trunc(TRY_CAST(regexp_extract(OriginAirportID, '[+-]?(\d+\.?\d*|\.\d+)', 0) AS DECIMAL(38,6))) AS INTEGER) END AS origin_airport_id,
         CASE WHEN regexp_full_match(DestAirportID, '\s*[+-]?(\d+\.?\d*|\.\d+)\s*') THEN TRY_CAST(trunc(TRY_CAST(regexp_extract(DestAirportID, '[+-]?(\d+\.?\d*|\.\d+)', 0) AS DECIMAL(38,6))) AS INTEGER) END AS dest_airport_id,
         CASE WHEN regexp_full_match(DepDelay, '\s*[+-]?(\d+\.?\d*|\.\d+)\s*') THEN TRY_CAST(trunc(TRY_CAST(regexp_extract(DepDelay, '[+-]?(\d+\.?\d*|\.\d+)', 0) AS DECIMAL(38,6))) AS INTEGER) END AS dep_delay,
         CASE WHEN regexp_full_match(ArrDelay, '\s*[+-]?(\d+\.?\d*|\.\d+)\s*') THEN TRY_CAST(trunc(TRY_CAST(regexp_extract(ArrDelay, '[+-]?(\d+\.?\d*|\.\d+)', 0) AS DECIMAL(38,6))) AS INTEGER) END AS arr_delay
  FROM flight_feed
),
typed_flights_raw AS (
  SELECT CASE WHEN regexp_full_match(DayofMonth, '\s*[+-]?(\d+\.?\d*|\.\d+)\s*') THEN TRY_CAST(trunc(TRY_CAST(regexp_extract(DayofMonth, '[+-]?(\d+\.?\d*|\.\d+)', 0) AS DECIMAL(38,6))) AS INTEGER) END AS day_of_month,
         CASE WHEN regexp_full_match(DayOfWeek, '\s*[+-]?(\d+\.?\d*|\.\d+)\s*') THEN TRY_CAST(trunc(TRY_CAST(regexp_extract(DayOfWeek, '[+-]?(\d+\.?\d*|\.\d+)', 0) AS DECIMAL(38,6))) AS INTEGER) END AS day_of_week,
         Carrier AS carrier,
         CASE WHEN regexp_full_match(OriginAirportID, '\s*[+-]?(\d+\.?\d*|\.\d+)\s*') THEN TRY_CAST(trunc(TRY_CAST(regexp_extract(OriginAirportID, '[+-]?(\d+\.?\d*|\.\d+)', 0) AS DECIMAL(38,6))) AS INTEGER) END AS origin_airport_id,
         CASE WHEN regexp_full_match(DestAirportID, '\s*[+-]?(\d+\.?\d*|\.\d+)\s*') THEN TRY_CAST(trunc(TRY_CAST(regexp_extract(DestAirportID, '[+-]?(\d+\.?\d*|\.\d+)', 0) AS DECIMAL(38,6))) AS INTEGER) END AS dest_airport_id,
         CASE WHEN regexp_full_match(DepDelay, '\s*[+-]?(\d+\.?\d*|\.\d+)\s*') THEN TRY_CAST(trunc(TRY_CAST(regexp_extract(DepDelay, '[+-]?(\d+\.?\d*|\.\d+)', 0) AS DECIMAL(38,6))) AS INTEGER) END AS dep_delay,
         CASE WHEN regexp_full_match(ArrDelay, '\s*[+-]?(\d+\.?\d*|\.\d+)\s*') THEN TRY_CAST(trunc(TRY_CAST(regexp_extract(ArrDelay, '[+-]?(\d+\.?\d*|\.\d+)', 0) AS DECIMAL(38,6))) AS INTEGER) END AS arr_delay
  FROM flight_feed_raw
),
matched AS (
  SELECT * FROM typed_flights INTERSECT SELECT * FROM typed_flights_raw
)
SELECT * FROM matched
