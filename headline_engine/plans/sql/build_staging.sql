WITH staged AS (
  SELECT md5(coalesce(url, title || strftime(timezone('UTC', published_at), '%Y-%m-%d %H:%M:%S'))) AS article_id,
         title, description, url, source, author, category, word_count,
         timezone('UTC', published_at) AS published_at,
         CAST(timezone('UTC', published_at) AS DATE) AS publish_date,
         processing_date, sentiment_label,
         CAST(CAST(CAST(sentiment_score AS DOUBLE) AS DECIMAL(18, 6)) AS DECIMAL(6, 4)) AS sentiment_score
  FROM gold_news
  WHERE title IS NOT NULL AND published_at IS NOT NULL
)
SELECT * FROM staged
