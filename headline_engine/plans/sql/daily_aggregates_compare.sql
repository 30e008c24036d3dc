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
, trends AS (
SELECT publish_date, category,
       CAST(count(*) AS BIGINT) AS article_count,
       CAST(((2 * sum(CAST(sentiment_score * 10000 AS BIGINT)) + count(sentiment_score))
             // NULLIF(2 * count(sentiment_score), 0)) / 10000.0 AS DECIMAL(6, 4)) AS avg_sentiment_score,
       CAST(count(*) FILTER (WHERE sentiment_label = 'POSITIVE') AS BIGINT) AS positive_count,
       CAST(count(*) FILTER (WHERE sentiment_label = 'NEGATIVE') AS BIGINT) AS negative_count,
       CAST(count(*) FILTER (WHERE sentiment_label = 'NEUTRAL') AS BIGINT) AS neutral_count
FROM fact GROUP BY publish_date, category
), daily AS (
  SELECT CAST(timezone('UTC', published_at) AS DATE) AS publish_date, category,
         CAST(count(*) AS BIGINT) AS article_count,
         avg(CAST(sentiment_score AS DOUBLE)) AS avg_sentiment_score
  FROM gold_news GROUP BY 1, 2
)
SELECT coalesce(d.publish_date, t.publish_date) AS publish_date,
       CASE WHEN d.article_count IS NOT NULL THEN d.category ELSE t.category END AS category,
       d.article_count AS gold_count, d.avg_sentiment_score AS gold_avg,
       t.article_count AS trend_count, t.avg_sentiment_score AS trend_avg
FROM daily d FULL OUTER JOIN trends t
  ON d.publish_date IS NOT DISTINCT FROM t.publish_date AND d.category IS NOT DISTINCT FROM t.category
