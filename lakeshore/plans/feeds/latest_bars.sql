-- Plain SQL for DuckDB over the raw tables registered as views by name.
-- One bar per ticker and bar time, from the most recently fetched envelope.
WITH elements AS (
  SELECT fetched_at, fetch_id, unnest(json_extract(body, '$.results[*]')) AS e
  FROM stock_envelopes
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.results') = 'ARRAY'
),
bars AS (
  SELECT fetched_at, fetch_id, CASE WHEN json_type(e, '$.T') = 'VARCHAR' THEN json_extract_string(e, '$.T') END AS ticker, CASE WHEN json_type(e, '$.v') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(e, '$.v') AS DOUBLE) END AS v, CASE WHEN json_type(e, '$.vw') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(e, '$.vw') AS DOUBLE) END AS vw, CASE WHEN json_type(e, '$.o') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(e, '$.o') AS DOUBLE) END AS o, CASE WHEN json_type(e, '$.c') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(e, '$.c') AS DOUBLE) END AS c, CASE WHEN json_type(e, '$.h') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(e, '$.h') AS DOUBLE) END AS h, CASE WHEN json_type(e, '$.l') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(e, '$.l') AS DOUBLE) END AS l, CASE WHEN json_type(e, '$.t') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(e, '$.t') AS BIGINT) END AS bar_time, CASE WHEN json_type(e, '$.n') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(e, '$.n') AS BIGINT) END AS n
  FROM elements
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ticker, bar_time ORDER BY fetched_at DESC, fetch_id DESC) AS rn
  FROM bars WHERE ticker IS NOT NULL AND bar_time IS NOT NULL
)
SELECT ticker, v, vw, o, c, h, l, bar_time, n FROM ranked WHERE rn = 1
UNION ALL
SELECT DISTINCT ticker, v, vw, o, c, h, l, bar_time, n FROM bars WHERE ticker IS NULL OR bar_time IS NULL
