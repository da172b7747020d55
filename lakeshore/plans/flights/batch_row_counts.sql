-- Plain SQL for DuckDB over the raw tables registered as views by name.
-- Row counts of every table the flights batch writes.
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
typed_airports AS (
  SELECT CASE WHEN regexp_full_match(airport_id, '\s*[+-]?(\d+\.?\d*|\.\d+)\s*') THEN TRY_CAST(trunc(TRY_CAST(regexp_extract(airport_id, '[+-]?(\d+\.?\d*|\.\d+)', 0) AS DECIMAL(38,6))) AS INTEGER) END AS airport_id, city, state, name FROM airport_list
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
unmatched AS (
  (SELECT *, 'flights' AS source_of_data FROM (SELECT * FROM typed_flights EXCEPT SELECT * FROM typed_flights_raw))
  UNION ALL
  (SELECT *, 'flights_raw' AS source_of_data FROM (SELECT * FROM typed_flights_raw EXCEPT SELECT * FROM typed_flights))
),
top_airports AS (
  SELECT a.airport_id, c.n AS number_of_departures, a.name AS airport_name
  FROM (SELECT origin_airport_id AS airport_id, count(*) AS n FROM dated GROUP BY 1) c
  JOIN typed_airports a ON a.airport_id = c.airport_id
  ORDER BY 2 DESC, 1 ASC, 3 ASC NULLS FIRST
  LIMIT 10
),
running AS (
  SELECT *, abs(arr_delay / nullif(avg(arr_delay) OVER (PARTITION BY carrier ORDER BY flight_date RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0)) AS ratio
  FROM dated
),
all_time AS (
  SELECT *, abs(arr_delay / nullif(avg(arr_delay) OVER (PARTITION BY carrier), 0)) AS ratio FROM dated
)
SELECT 'airports' AS output, count(*) AS row_count FROM typed_airports
UNION ALL SELECT 'flights', count(*) FROM typed_flights
UNION ALL SELECT 'flights_raw', count(*) FROM typed_flights_raw
UNION ALL SELECT 'matched', count(*) FROM matched
UNION ALL SELECT 'unmatched', count(*) FROM unmatched
UNION ALL SELECT 'dated', count(*) FROM dated
UNION ALL SELECT 'top_airports', count(*) FROM top_airports
UNION ALL SELECT 'anomalies_running', count(*) FROM running WHERE ratio > 3.0
UNION ALL SELECT 'anomalies_all_time', count(*) FROM all_time WHERE ratio > 5.0
