-- Plain SQL for DuckDB over the raw tables registered as views by name.
-- Dated flights above five times their carrier's overall average delay.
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
),
calendar AS (
  SELECT CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week, CAST(day(d) AS INTEGER) AS day_of_month, max(d) AS flight_date
  FROM (SELECT CAST(range AS DATE) AS d FROM range(DATE '2020-01-01', DATE '2021-01-01', INTERVAL 1 DAY))
  GROUP BY 1, 2
),
dated AS (
  SELECT m.day_of_week, m.day_of_month, m.carrier, m.origin_airport_id, m.dest_airport_id, m.dep_delay, m.arr_delay, c.flight_date
  FROM matched m JOIN calendar c ON m.day_of_week = c.day_of_week AND m.day_of_month = c.day_of_month
),
scored AS (
  SELECT *, avg(arr_delay) OVER (PARTITION BY carrier) AS avg_all_time FROM dated
)
SELECT *, abs(arr_delay / nullif(avg_all_time, 0)) AS avg_diff_percent
FROM scored WHERE abs(arr_delay / nullif(avg_all_time, 0)) > 5.0
