-- Plain SQL for DuckDB over the raw tables registered as views by name.
-- Keys found on more than one row of the typed airports, cleaned listings and cars.
WITH airports AS (
  SELECT CASE WHEN regexp_full_match(airport_id, '\s*[+-]?(\d+\.?\d*|\.\d+)\s*') THEN TRY_CAST(trunc(TRY_CAST(regexp_extract(airport_id, '[+-]?(\d+\.?\d*|\.\d+)', 0) AS DECIMAL(38,6))) AS INTEGER) END AS airport_id, city, state, name FROM airport_list
),
apps AS (
  SELECT App AS application_name, Category AS category, Rating AS rating, TRY_CAST(Reviews AS FLOAT) AS reviews, Size AS size,
         TRY_CAST(regexp_replace(Installs, '[^0-9]', '', 'g') AS DOUBLE) AS num_of_installs,
         TRY_CAST(Price AS DOUBLE) AS price, CAST(ages.age_limit AS BIGINT) AS age_limit, Genres AS genres, Current_Ver AS version
  FROM app_catalog JOIN (VALUES ('Adults only 18+', 18), ('Mature 17+', 17), ('Teen', 12), ('Everyone 10+', 10), ('Everyone', 0)) AS ages(label, age_limit)
    ON app_catalog.Content_Rating = ages.label
),
app_rows AS (SELECT application_name, category, rating, reviews, size, num_of_installs, price, age_limit, genres, version, count(*) AS n FROM apps GROUP BY ALL),
car_rows AS (SELECT car_id, driver_id, model_id, color_id, count(*) AS n FROM car_fleet WHERE car_id IS NOT NULL GROUP BY ALL)
SELECT 'airports' AS dimension, CAST(airport_id AS VARCHAR) AS key_value, sum(n)::BIGINT AS listings, count(*) AS distinct_listings
FROM (SELECT a.airport_id, a.city, a.state, a.name, count(*) AS n FROM airports a WHERE a.airport_id IS NOT NULL GROUP BY ALL)
GROUP BY airport_id HAVING sum(n) > 1
UNION ALL
SELECT 'apps', application_name, sum(n)::BIGINT, count(*) FROM app_rows GROUP BY application_name HAVING sum(n) > 1
UNION ALL
SELECT 'cars', CAST(car_id AS VARCHAR), sum(n)::BIGINT, count(*) FROM car_rows GROUP BY car_id HAVING sum(n) > 1
