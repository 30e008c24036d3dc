SELECT category, CAST(hour(timezone('UTC', published_at)) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS articles
FROM gold_news WHERE published_at IS NOT NULL GROUP BY 1, 2
