SELECT CAST(timezone('UTC', published_at) AS DATE) AS publish_date, category,
       CAST(count(*) AS BIGINT) AS article_count,
       avg(CAST(sentiment_score AS DOUBLE)) AS avg_sentiment_score
FROM gold_news
GROUP BY 1, 2
