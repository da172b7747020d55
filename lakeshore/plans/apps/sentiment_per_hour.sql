-- Plain SQL for DuckDB over the raw tables registered as views by name.
-- Sentiment of the review messages per app and hour of arrival.
WITH messages AS (
  SELECT "timestamp", CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS j
  FROM review_messages
),
reviews AS (
  SELECT "timestamp",
         CASE WHEN json_type(j, '$.application_name') = 'VARCHAR' THEN json_extract_string(j, '$.application_name') END AS application_name,
         CASE WHEN json_type(j, '$.sentiment_rank') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.sentiment_rank') AS INTEGER) END AS r,
         CASE WHEN json_type(j, '$.sentiment_polarity') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(j, '$.sentiment_polarity') AS FLOAT) END AS p,
         CASE WHEN json_type(j, '$.sentiment_subjectivity') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(j, '$.sentiment_subjectivity') AS FLOAT) END AS s
  FROM messages
)
SELECT application_name, CAST(date_trunc('hour', "timestamp") AS TIMESTAMP) AS hour_start,
       count(*) FILTER (WHERE r = 1) AS num_of_positive_sentiments,
       count(*) FILTER (WHERE r = 0) AS num_of_neutral_sentiments,
       count(*) FILTER (WHERE r = -1) AS num_of_negative_sentiments,
       avg(p) AS avg_sentiment_polarity, avg(s) AS avg_sentiment_subjectivity
FROM reviews WHERE application_name IS NOT NULL GROUP BY 1, 2
