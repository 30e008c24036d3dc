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
), by_source AS (
  SELECT s.* FROM staged s LEFT JOIN (
    SELECT DISTINCT source AS src FROM staged
  ) d ON s.source = d.src
), per_source AS (
  SELECT source, count(*) AS n FROM staged GROUP BY source
), per_dim AS (
  SELECT source_name, count(*) AS k FROM dim GROUP BY source_name
), checks AS (
  SELECT 'labels_add_up' AS check_name,
         count(*) FILTER (WHERE positive_count + negative_count + neutral_count <> article_count) AS violations
  FROM trends
  UNION ALL
  SELECT 'dim_grain', count(*) FROM (
    SELECT source_name, category FROM dim GROUP BY ALL HAVING count(*) > 1)
  UNION ALL
  SELECT 'fact_rows', abs((SELECT count(*) FROM fact) - (
    SELECT coalesce(sum(p.n * coalesce(d.k, 1)), 0) FROM per_source p LEFT JOIN per_dim d ON p.source = d.source_name))
  UNION ALL
  SELECT 'source_grain_rows', abs((SELECT count(*) FROM by_source) - (SELECT count(*) FROM staged))
)
SELECT check_name, CAST(violations AS BIGINT) AS violations, violations = 0 AS ok FROM checks
