-- Plain SQL for DuckDB over the raw tables registered as views by name.
-- One row per store category; an app counts by its listing with the most reviews.
WITH apps AS (
  SELECT App AS application_name, Category AS category, Rating AS rating, TRY_CAST(Reviews AS FLOAT) AS reviews, Size AS size,
         TRY_CAST(regexp_replace(Installs, '[^0-9]', '', 'g') AS DOUBLE) AS num_of_installs,
         TRY_CAST(Price AS DOUBLE) AS price, CAST(ages.age_limit AS BIGINT) AS age_limit, Genres AS genres, Current_Ver AS version
  FROM app_catalog JOIN (VALUES ('Adults only 18+', 18), ('Mature 17+', 17), ('Teen', 12), ('Everyone 10+', 10), ('Everyone', 0)) AS ages(label, age_limit) ON app_catalog.Content_Rating = ages.label
),
reviews AS (
  SELECT App AS application_name, Translated_Review AS translated_review, CAST(ranks.sentiment_rank AS BIGINT) AS sentiment_rank,
         TRY_CAST(Sentiment_Polarity AS FLOAT) AS sentiment_polarity, TRY_CAST(Sentiment_Subjectivity AS FLOAT) AS sentiment_subjectivity
  FROM app_reviews JOIN (VALUES ('Positive', 1), ('Neutral', 0), ('Negative', -1)) AS ranks(label, sentiment_rank) ON app_reviews.Sentiment = ranks.label
),
chosen AS (
  SELECT * FROM apps
  QUALIFY row_number() OVER (
    PARTITION BY application_name
    ORDER BY CASE WHEN isnan(reviews) THEN NULL ELSE reviews END DESC NULLS LAST,
             category NULLS FIRST, rating NULLS FIRST, size NULLS FIRST, num_of_installs NULLS FIRST, price NULLS FIRST,
             age_limit NULLS FIRST, genres NULLS FIRST, version NULLS FIRST
  ) = 1
),
counts AS (
  SELECT application_name, count(*) FILTER (WHERE sentiment_rank = 1) AS positive,
         count(*) FILTER (WHERE sentiment_rank = 0) AS neutral, count(*) FILTER (WHERE sentiment_rank = -1) AS negative
  FROM reviews GROUP BY application_name
)
SELECT category, count(*) AS apps, sum(num_of_installs) AS installs,
       avg(CASE WHEN NOT isnan(TRY_CAST(rating AS DOUBLE)) THEN TRY_CAST(rating AS DOUBLE) END) AS avg_rating,
       CAST(coalesce(sum(positive), 0) AS BIGINT) AS positive, CAST(coalesce(sum(neutral), 0) AS BIGINT) AS neutral,
       CAST(coalesce(sum(negative), 0) AS BIGINT) AS negative
FROM chosen LEFT JOIN counts USING (application_name) GROUP BY category
