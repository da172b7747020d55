-- Plain SQL for DuckDB over the raw tables registered as views by name.
-- Per feed and numeric column: raw cells and cells the lenient typing rejects.
SELECT 'flights' AS feed, 'DayofMonth' AS column_name, count(DayofMonth) AS raw_values, count(*) FILTER (WHERE DayofMonth IS NOT NULL AND (CASE WHEN regexp_full_match(DayofMonth, '\s*[+-]?(\d+\.?\d*|\.\d+)\s*') THEN TRY_CAST(trunc(TRY_CAST(regexp_extract(DayofMonth, '[+-]?(\d+\.?\d*|\.\d+)', 0) AS DECIMAL(38,6))) AS INTEGER) END) IS NULL) AS failed FROM flight_feed
UNION ALL
SELECT 'flights' AS feed, 'DayOfWeek' AS column_name, count(DayOfWeek) AS raw_values, count(*) FILTER (WHERE DayOfWeek IS NOT NULL AND (CASE WHEN regexp_full_match(DayOfWeek, '\s*[+-]?(\d+\.?\d*|\.\d+)\s*') THEN TRY_CAST(trunc(TRY_CAST(regexp_extract(DayOfWeek, '[+-]?(\d+\.?\d*|\.\d+)', 0) AS DECIMAL(38,6))) AS INTEGER) END) IS NULL) AS failed FROM flight_feed
UNION ALL
SELECT 'flights' AS feed, 'OriginAirportID' AS column_name, count(OriginAirportID) AS raw_values, count(*) FILTER (WHERE OriginAirportID IS NOT NULL AND (CASE WHEN regexp_full_match(OriginAirportID, '\s*[+-]?(\d+\.?\d*|\.\d+)\s*') THEN TRY_CAST(trunc(TRY_CAST(regexp_extract(OriginAirportID, '[+-]?(\d+\.?\d*|\.\d+)', 0) AS DECIMAL(38,6))) AS INTEGER) END) IS NULL) AS failed FROM flight_feed
UNION ALL
SELECT 'flights' AS feed, 'DestAirportID' AS column_name, count(DestAirportID) AS raw_values, count(*) FILTER (WHERE DestAirportID IS NOT NULL AND (CASE WHEN regexp_full_match(DestAirportID, '\s*[+-]?(\d+\.?\d*|\.\d+)\s*') THEN TRY_CAST(trunc(TRY_CAST(regexp_extract(DestAirportID, '[+-]?(\d+\.?\d*|\.\d+)', 0) AS DECIMAL(38,6))) AS INTEGER) END) IS NULL) AS failed FROM flight_feed
UNION ALL
SELECT 'flights' AS feed, 'DepDelay' AS column_name, count(DepDelay) AS raw_values, count(*) FILTER (WHERE DepDelay IS NOT NULL AND (CASE WHEN regexp_full_match(DepDelay, '\s*[+-]?(\d+\.?\d*|\.\d+)\s*') THEN TRY_CAST(trunc(TRY_CAST(regexp_extract(DepDelay, '[+-]?(\d+\.?\d*|\.\d+)', 0) AS DECIMAL(38,6))) AS INTEGER) END) IS NULL) AS failed FROM flight_feed
UNION ALL
SELECT 'flights' AS feed, 'ArrDelay' AS column_name, count(ArrDelay) AS raw_values, count(*) FILTER (WHERE ArrDelay IS NOT NULL AND (CASE WHEN regexp_full_match(ArrDelay, '\s*[+-]?(\d+\.?\d*|\.\d+)\s*') THEN TRY_CAST(trunc(TRY_CAST(regexp_extract(ArrDelay, '[+-]?(\d+\.?\d*|\.\d+)', 0) AS DECIMAL(38,6))) AS INTEGER) END) IS NULL) AS failed FROM flight_feed
UNION ALL
SELECT 'flights_raw' AS feed, 'DayofMonth' AS column_name, count(DayofMonth) AS raw_values, count(*) FILTER (WHERE DayofMonth IS NOT NULL AND (CASE WHEN regexp_full_match(DayofMonth, '\s*[+-]?(\d+\.?\d*|\.\d+)\s*') THEN TRY_CAST(trunc(TRY_CAST(regexp_extract(DayofMonth, '[+-]?(\d+\.?\d*|\.\d+)', 0) AS DECIMAL(38,6))) AS INTEGER) END) IS NULL) AS failed FROM flight_feed_raw
UNION ALL
SELECT 'flights_raw' AS feed, 'DayOfWeek' AS column_name, count(DayOfWeek) AS raw_values, count(*) FILTER (WHERE DayOfWeek IS NOT NULL AND (CASE WHEN regexp_full_match(DayOfWeek, '\s*[+-]?(\d+\.?\d*|\.\d+)\s*') THEN TRY_CAST(trunc(TRY_CAST(regexp_extract(DayOfWeek, '[+-]?(\d+\.?\d*|\.\d+)', 0) AS DECIMAL(38,6))) AS INTEGER) END) IS NULL) AS failed FROM flight_feed_raw
UNION ALL
SELECT 'flights_raw' AS feed, 'OriginAirportID' AS column_name, count(OriginAirportID) AS raw_values, count(*) FILTER (WHERE OriginAirportID IS NOT NULL AND (CASE WHEN regexp_full_match(OriginAirportID, '\s*[+-]?(\d+\.?\d*|\.\d+)\s*') THEN TRY_CAST(trunc(TRY_CAST(regexp_extract(OriginAirportID, '[+-]?(\d+\.?\d*|\.\d+)', 0) AS DECIMAL(38,6))) AS INTEGER) END) IS NULL) AS failed FROM flight_feed_raw
UNION ALL
SELECT 'flights_raw' AS feed, 'DestAirportID' AS column_name, count(DestAirportID) AS raw_values, count(*) FILTER (WHERE DestAirportID IS NOT NULL AND (CASE WHEN regexp_full_match(DestAirportID, '\s*[+-]?(\d+\.?\d*|\.\d+)\s*') THEN TRY_CAST(trunc(TRY_CAST(regexp_extract(DestAirportID, '[+-]?(\d+\.?\d*|\.\d+)', 0) AS DECIMAL(38,6))) AS INTEGER) END) IS NULL) AS failed FROM flight_feed_raw
UNION ALL
SELECT 'flights_raw' AS feed, 'DepDelay' AS column_name, count(DepDelay) AS raw_values, count(*) FILTER (WHERE DepDelay IS NOT NULL AND (CASE WHEN regexp_full_match(DepDelay, '\s*[+-]?(\d+\.?\d*|\.\d+)\s*') THEN TRY_CAST(trunc(TRY_CAST(regexp_extract(DepDelay, '[+-]?(\d+\.?\d*|\.\d+)', 0) AS DECIMAL(38,6))) AS INTEGER) END) IS NULL) AS failed FROM flight_feed_raw
UNION ALL
SELECT 'flights_raw' AS feed, 'ArrDelay' AS column_name, count(ArrDelay) AS raw_values, count(*) FILTER (WHERE ArrDelay IS NOT NULL AND (CASE WHEN regexp_full_match(ArrDelay, '\s*[+-]?(\d+\.?\d*|\.\d+)\s*') THEN TRY_CAST(trunc(TRY_CAST(regexp_extract(ArrDelay, '[+-]?(\d+\.?\d*|\.\d+)', 0) AS DECIMAL(38,6))) AS INTEGER) END) IS NULL) AS failed FROM flight_feed_raw
