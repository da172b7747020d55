-- Plain SQL for DuckDB over the raw tables registered as views by name.
-- Closes of each ticker in order, the bar fetched last for each time.
WITH elements AS (
  SELECT fetched_at, fetch_id, unnest(json_extract(body, '$.results[*]')) AS e,
         generate_subscripts(json_extract(body, '$.results[*]'), 1) AS place
  FROM stock_envelopes
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.results') = 'ARRAY'
),
bars AS (
  SELECT fetched_at, fetch_id, place,
         CASE WHEN json_type(e, '$.T') = 'VARCHAR' THEN json_extract_string(e, '$.T') END AS ticker,
         CASE WHEN json_type(e, '$.t') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(e, '$.t') AS BIGINT) END AS bar_time,
         CASE WHEN json_type(e, '$.c') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(e, '$.c') AS DOUBLE) END AS close
  FROM elements
),
kept AS (
  SELECT ticker, bar_time, close FROM bars
  WHERE ticker IS NOT NULL AND bar_time IS NOT NULL AND close IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ticker, bar_time ORDER BY fetched_at DESC, fetch_id DESC, place DESC) = 1
)
SELECT ticker, bar_time, close, lag(close) OVER history AS previous_close,
       close / nullif(lag(close) OVER history, 0) - 1 AS daily_return,
       avg(close) OVER (PARTITION BY ticker ORDER BY bar_time ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS moving_avg
FROM kept WINDOW history AS (PARTITION BY ticker ORDER BY bar_time)
