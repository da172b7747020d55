-- Plain SQL for DuckDB over the raw tables registered as views by name.
-- Trips by the hour of their pickup, as written; each page counts once.
WITH pages AS (
  SELECT DISTINCT page_offset, body FROM taxi_pages
),
elements AS (
  SELECT unnest(json_extract(body, '$[*]')) AS e
  FROM pages WHERE json_valid(body) AND json_type(body) = 'ARRAY'
),
texts AS (
  SELECT CASE WHEN json_type(e, '$.lpep_pickup_datetime') = 'VARCHAR' THEN json_extract_string(e, '$.lpep_pickup_datetime') END AS p,
         CASE WHEN json_type(e, '$.lpep_dropoff_datetime') = 'VARCHAR' THEN json_extract_string(e, '$.lpep_dropoff_datetime') END AS d
  FROM elements
),
times AS (
  SELECT CASE WHEN regexp_full_match(p, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?') THEN TRY_CAST(p AS TIMESTAMP) END AS p,
         CASE WHEN regexp_full_match(d, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?') THEN TRY_CAST(d AS TIMESTAMP) END AS d
  FROM texts
)
SELECT CAST(p AS DATE) AS pickup_date, CAST(hour(p) AS INTEGER) AS pickup_hour, count(*) AS trips,
       avg(date_diff('microsecond', p, d) / 60e6) AS avg_minutes
FROM times WHERE p IS NOT NULL GROUP BY 1, 2
