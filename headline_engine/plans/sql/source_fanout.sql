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
)
SELECT s.source AS source_name,
       CAST(coalesce(max(k.category_count), 0) AS BIGINT) AS category_count,
       CAST(count(*) AS BIGINT) AS staged_rows,
       CAST(CASE WHEN s.source IS NULL THEN count(*) ELSE count(*) * coalesce(max(k.category_count), 0) END AS BIGINT) AS fact_rows
FROM staged s LEFT JOIN (SELECT source_name, count(*) AS category_count FROM dim GROUP BY source_name) k
  ON s.source IS NOT DISTINCT FROM k.source_name
GROUP BY s.source
