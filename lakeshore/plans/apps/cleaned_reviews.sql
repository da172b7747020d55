-- Plain SQL for DuckDB over the raw tables registered as views by name.
-- Cleaned reviews: exact sentiment lookup, scores as floats.
WITH reviews AS (
  SELECT App AS application_name, Translated_Review AS translated_review, CAST(ranks.sentiment_rank AS BIGINT) AS sentiment_rank,
         TRY_CAST(Sentiment_Polarity AS FLOAT) AS sentiment_polarity, TRY_CAST(Sentiment_Subjectivity AS FLOAT) AS sentiment_subjectivity
  FROM app_reviews JOIN (VALUES ('Positive', 1), ('Neutral', 0), ('Negative', -1)) AS ranks(label, sentiment_rank) ON app_reviews.Sentiment = ranks.label
)
SELECT * FROM reviews
