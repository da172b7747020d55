-- Plain SQL for DuckDB over the raw tables registered as views by name.
-- Unmatched flights as pairs with one revised delay, and those in no pair.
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
unmatched AS (
  (SELECT *, 'flights' AS source_of_data FROM (SELECT * FROM typed_flights EXCEPT SELECT * FROM typed_flights_raw))
  UNION ALL
  (SELECT *, 'flights_raw' AS source_of_data FROM (SELECT * FROM typed_flights_raw EXCEPT SELECT * FROM typed_flights))
),
pairs AS (
  SELECT a.*, b.dep_delay AS raw_dep_delay, b.arr_delay AS raw_arr_delay
  FROM unmatched a JOIN unmatched b
    ON a.source_of_data = 'flights' AND b.source_of_data = 'flights_raw'
   AND a.day_of_month IS NOT DISTINCT FROM b.day_of_month AND a.day_of_week IS NOT DISTINCT FROM b.day_of_week
   AND a.carrier IS NOT DISTINCT FROM b.carrier AND a.origin_airport_id IS NOT DISTINCT FROM b.origin_airport_id
   AND a.dest_airport_id IS NOT DISTINCT FROM b.dest_airport_id
   AND (a.dep_delay IS NOT DISTINCT FROM b.dep_delay) <> (a.arr_delay IS NOT DISTINCT FROM b.arr_delay)
),
paired AS (
  SELECT * EXCLUDE (raw_dep_delay, raw_arr_delay) FROM pairs
  UNION ALL
  SELECT * EXCLUDE (dep_delay, arr_delay, source_of_data, raw_dep_delay, raw_arr_delay), raw_dep_delay, raw_arr_delay, 'flights_raw' FROM pairs
),
alone AS (SELECT * FROM unmatched EXCEPT SELECT * FROM paired)
SELECT day_of_month, day_of_week, carrier, origin_airport_id, dest_airport_id, 'revised' AS finding,
       dep_delay, arr_delay, raw_dep_delay, raw_arr_delay FROM pairs
UNION ALL
SELECT day_of_month, day_of_week, carrier, origin_airport_id, dest_airport_id, 'only_' || source_of_data,
       CASE WHEN source_of_data = 'flights' THEN dep_delay END, CASE WHEN source_of_data = 'flights' THEN arr_delay END,
       CASE WHEN source_of_data = 'flights_raw' THEN dep_delay END, CASE WHEN source_of_data = 'flights_raw' THEN arr_delay END
FROM alone
