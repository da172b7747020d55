-- Plain SQL for DuckDB over the raw tables registered as views by name.
-- Words of negative and other reviews per store category, each once a review.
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
told AS (
  SELECT category, sentiment_rank, translated_review FROM (SELECT DISTINCT * FROM reviews) r JOIN chosen USING (application_name)
),
totals AS (
  SELECT category, count(*) FILTER (WHERE sentiment_rank = -1) AS negative, count(*) FILTER (WHERE sentiment_rank <> -1) AS other
  FROM told GROUP BY category
),
words AS (
  SELECT category, sentiment_rank,
         unnest(list_distinct(list_transform(regexp_extract_all(translated_review, '[\p{L}\p{M}]+'), lambda w: lower(w)))) AS word
  FROM told
),
counts AS (
  SELECT category, word, count(*) FILTER (WHERE sentiment_rank = -1) AS negative_reviews,
         count(*) FILTER (WHERE sentiment_rank <> -1) AS other_reviews
  FROM words GROUP BY category, word
)
SELECT c.category, word, negative_reviews, other_reviews, negative_reviews / nullif(negative, 0) - other_reviews / nullif(other, 0) AS excess
FROM counts c JOIN totals t ON c.category IS NOT DISTINCT FROM t.category
