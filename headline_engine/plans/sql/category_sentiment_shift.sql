WITH staged AS (
  SELECT category, CAST(timezone('UTC', published_at) AS DATE) AS publish_date, sentiment_label
  FROM gold_news
  WHERE title IS NOT NULL AND published_at IS NOT NULL
),
daily AS (
  SELECT category, publish_date, CAST(count(*) AS BIGINT) AS articles,
         CAST(count(*) FILTER (WHERE sentiment_label = 'POSITIVE') AS DOUBLE) / count(*) AS positive_share,
         CAST(count(*) FILTER (WHERE sentiment_label = 'NEGATIVE') AS DOUBLE) / count(*) AS negative_share
  FROM staged GROUP BY category, publish_date
)
SELECT category, publish_date, articles, positive_share, negative_share,
       lag(publish_date) OVER w AS previous_date,
       positive_share - lag(positive_share) OVER w AS positive_share_change,
       negative_share - lag(negative_share) OVER w AS negative_share_change
FROM daily
WINDOW w AS (PARTITION BY category ORDER BY publish_date)
