-- Plain SQL for DuckDB over the raw tables registered as views by name.
-- Cleaned listings with numeric rating (default -1) and price without its dollar sign.
WITH typed AS (
  SELECT App AS application_name, Category AS category, TRY_CAST(Rating AS DOUBLE) AS r, TRY_CAST(Reviews AS FLOAT) AS reviews, Size AS size,
         TRY_CAST(regexp_replace(Installs, '[^0-9]', '', 'g') AS DOUBLE) AS num_of_installs,
         TRY_CAST(CASE WHEN starts_with(Price, '$') THEN substr(Price, 2) ELSE Price END AS DOUBLE) AS price,
         CAST(ages.age_limit AS BIGINT) AS age_limit, Genres AS genres, Current_Ver AS version
  FROM app_catalog JOIN (VALUES ('Adults only 18+', 18), ('Mature 17+', 17), ('Teen', 12), ('Everyone 10+', 10), ('Everyone', 0)) AS ages(label, age_limit) ON app_catalog.Content_Rating = ages.label
)
SELECT application_name, category, CASE WHEN r IS NULL OR isnan(r) THEN -1.0 ELSE r END AS rating, reviews, size, num_of_installs, price, age_limit, genres, version FROM typed
