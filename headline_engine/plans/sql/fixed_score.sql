SELECT DISTINCT sentiment_score AS score,
       CAST(CAST(CAST(sentiment_score AS DOUBLE) AS DECIMAL(18, 6)) AS DECIMAL(6, 4)) AS fixed
FROM gold_news
