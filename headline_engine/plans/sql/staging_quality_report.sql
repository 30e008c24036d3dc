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
, checks AS (
  SELECT 'not_null' AS check_name, 'article_id' AS column_name, count(*) AS failures FROM staged WHERE article_id IS NULL
  UNION ALL
  SELECT 'unique', 'article_id', count(*) FROM (
    SELECT article_id FROM staged WHERE article_id IS NOT NULL GROUP BY article_id HAVING count(*) > 1)
  UNION ALL
  SELECT 'not_null', 'title', count(*) FROM staged WHERE title IS NULL
  UNION ALL
  SELECT 'not_null', 'published_at', count(*) FROM staged WHERE published_at IS NULL
  UNION ALL
  SELECT 'accepted_values', 'sentiment_label', count(*) FROM (
    SELECT sentiment_label FROM staged
    WHERE sentiment_label IS NOT NULL AND sentiment_label NOT IN ('POSITIVE', 'NEGATIVE', 'NEUTRAL')
    GROUP BY sentiment_label)
)
SELECT check_name, column_name, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM checks
