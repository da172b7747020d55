-- Plain SQL for DuckDB over the raw tables registered as views by name.
-- Cleaned listings: exact content-rating lookup, numbers parsed.
WITH apps AS (
  SELECT App AS application_name, Category AS category, Rating AS rating, TRY_CAST(Reviews AS FLOAT) AS reviews, Size AS size,
         TRY_CAST(regexp_replace(Installs, '[^0-9]', '', 'g') AS DOUBLE) AS num_of_installs,
         TRY_CAST(Price AS DOUBLE) AS price, CAST(ages.age_limit AS BIGINT) AS age_limit, Genres AS genres, Current_Ver AS version
  FROM app_catalog JOIN (VALUES ('Adults only 18+', 18), ('Mature 17+', 17), ('Teen', 12), ('Everyone 10+', 10), ('Everyone', 0)) AS ages(label, age_limit) ON app_catalog.Content_Rating = ages.label
)
SELECT * FROM apps
