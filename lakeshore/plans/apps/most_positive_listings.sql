-- Plain SQL for DuckDB over the raw tables registered as views by name.
-- The ten (app, listing) rows with the most positive reviews.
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
stats AS (
  SELECT application_name,
         count(*) FILTER (WHERE sentiment_rank = 1) AS num_of_positive_sentiments,
         count(*) FILTER (WHERE sentiment_rank = 0) AS num_of_neutral_sentiments,
         count(*) FILTER (WHERE sentiment_rank = -1) AS num_of_negative_sentiments,
         avg(sentiment_polarity) AS avg_sentiment_polarity,
         avg(sentiment_subjectivity) AS avg_sentiment_subjectivity
  FROM reviews GROUP BY application_name
),
joined AS (
  SELECT s.*, a.category, a.rating, a.reviews, a.size, a.num_of_installs, a.price, a.age_limit, a.genres, a.version
  FROM stats s JOIN apps a ON s.application_name = a.application_name
)
SELECT * FROM joined
ORDER BY num_of_positive_sentiments DESC, application_name ASC, num_of_neutral_sentiments ASC NULLS FIRST, num_of_negative_sentiments ASC NULLS FIRST, avg_sentiment_polarity ASC NULLS FIRST, avg_sentiment_subjectivity ASC NULLS FIRST, category ASC NULLS FIRST, rating ASC NULLS FIRST, reviews ASC NULLS FIRST, size ASC NULLS FIRST, num_of_installs ASC NULLS FIRST, price ASC NULLS FIRST, age_limit ASC NULLS FIRST, genres ASC NULLS FIRST, version ASC NULLS FIRST
LIMIT 10
