WITH staged AS (
  SELECT md5(coalesce(url, title || strftime(timezone('UTC', published_at), '%Y-%m-%d %H:%M:%S'))) AS article_id,
         title, description, url, source, author, category, word_count,
         timezone('UTC', published_at) AS published_at,
         CAST(timezone('UTC', published_at) AS DATE) AS publish_date,
         processing_date, sentiment_label,
         CAST(CAST(CAST(sentiment_score AS DOUBLE) AS DECIMAL(18, 6)) AS DECIMAL(6, 4)) AS sentiment_score
  FROM gold_news
  WHERE title IS NOT NULL AND published_at IS NOT NULL
), pairs AS (
  SELECT source, category, count(*) AS n FROM staged GROUP BY source, category
), dim AS (
  SELECT md5(source) AS source_key, source AS source_name, category,
         CAST(sum(n) OVER (PARTITION BY source) AS BIGINT) AS total_articles
  FROM pairs
), fact AS (
  SELECT s.article_id, s.title, s.description, s.url, s.author, s.category, s.word_count,
         s.publish_date, s.published_at, s.processing_date, s.sentiment_label, s.sentiment_score,
         d.source_key, d.source_name
  FROM staged s LEFT JOIN dim d ON s.source = d.source_name
)
SELECT title, category, sentiment_label, sentiment_score, publish_date, source_name
FROM fact WHERE category IN ('technology', 'health') AND sentiment_label IN ('NEGATIVE', 'NEUTRAL')
