-- Plain SQL for DuckDB over the raw tables registered as views by name.
-- Typed airport list: lenient integer ids, other columns copied.
WITH typed_airports AS (
  SELECT CASE WHEN regexp_full_match(airport_id, '\s*[+-]?(\d+\.?\d*|\.\d+)\s*') THEN TRY_CAST(trunc(TRY_CAST(regexp_extract(airport_id, '[+-]?(\d+\.?\d*|\.\d+)', 0) AS DECIMAL(38,6))) AS INTEGER) END AS airport_id, city, state, name FROM airport_list
)
SELECT * FROM typed_airports
