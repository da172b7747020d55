-- Plain SQL for DuckDB over the raw tables registered as views by name.
-- Every bar of every envelope under plain names, with its envelope's request date.
WITH elements AS (
  SELECT request_date, unnest(json_extract(body, '$.results[*]')) AS e
  FROM stock_envelopes
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.results') = 'ARRAY'
)
SELECT CASE WHEN json_type(e, '$.T') = 'VARCHAR' THEN json_extract_string(e, '$.T') END AS ticker,
       CASE WHEN json_type(e, '$.v') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(e, '$.v') AS DOUBLE) END AS volume, CASE WHEN json_type(e, '$.vw') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(e, '$.vw') AS DOUBLE) END AS vwap, CASE WHEN json_type(e, '$.o') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(e, '$.o') AS DOUBLE) END AS open, CASE WHEN json_type(e, '$.c') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(e, '$.c') AS DOUBLE) END AS close, CASE WHEN json_type(e, '$.h') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(e, '$.h') AS DOUBLE) END AS high, CASE WHEN json_type(e, '$.l') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(e, '$.l') AS DOUBLE) END AS low,
       CASE WHEN json_type(e, '$.t') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(e, '$.t') AS BIGINT) END AS bar_time, CASE WHEN json_type(e, '$.n') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(e, '$.n') AS BIGINT) END AS trades, request_date
FROM elements
