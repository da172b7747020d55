-- Plain SQL for DuckDB over the raw tables registered as views by name.
-- Saved responses whose body does not parse: taxi pages as an array, stock envelopes as an object.
SELECT 'taxi' AS source, fetch_id, timezone('UTC', fetched_at) AS fetched_at, CAST(length(body) AS INTEGER) AS body_chars
FROM taxi_pages WHERE NOT json_valid(body) OR json_type(body) <> 'ARRAY'
UNION ALL
SELECT 'stock' AS source, fetch_id, timezone('UTC', fetched_at) AS fetched_at, CAST(length(body) AS INTEGER) AS body_chars
FROM stock_envelopes WHERE NOT json_valid(body) OR json_type(body) <> 'OBJECT'
