-- Plain SQL for DuckDB over the raw tables registered as views by name.
-- Raw labels outside the exact content-rating and sentiment lookups, with their row counts.
SELECT 'apps' AS source, Content_Rating AS label, count(*) AS dropped FROM app_catalog
WHERE Content_Rating IS NULL OR Content_Rating NOT IN ('Adults only 18+', 'Mature 17+', 'Teen', 'Everyone 10+', 'Everyone')
GROUP BY Content_Rating
UNION ALL
SELECT 'reviews' AS source, Sentiment AS label, count(*) AS dropped FROM app_reviews
WHERE Sentiment IS NULL OR Sentiment NOT IN ('Positive', 'Neutral', 'Negative')
GROUP BY Sentiment
