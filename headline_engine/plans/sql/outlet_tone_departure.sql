WITH staged AS (
  SELECT source, category, CAST(timezone('UTC', published_at) AS DATE) AS publish_date, sentiment_label
  FROM gold_news
  WHERE title IS NOT NULL AND published_at IS NOT NULL
),
outlet_days AS (
  SELECT source, category, publish_date, count(*) AS n,
         count(*) FILTER (WHERE sentiment_label = 'POSITIVE') AS pos,
         count(*) FILTER (WHERE sentiment_label = 'NEGATIVE') AS neg
  FROM staged WHERE source IS NOT NULL
  GROUP BY source, category, publish_date
),
category_days AS (
  SELECT category, publish_date, count(*) AS peer_n,
         count(*) FILTER (WHERE sentiment_label = 'POSITIVE') AS peer_pos,
         count(*) FILTER (WHERE sentiment_label = 'NEGATIVE') AS peer_neg
  FROM staged GROUP BY category, publish_date
),
totals AS (
  SELECT o.source, o.category, count(*) AS days, sum(n) AS articles, sum(pos) AS pos, sum(neg) AS neg,
         sum(peer_n) AS peer_articles, sum(peer_pos) AS peer_pos, sum(peer_neg) AS peer_neg
  FROM outlet_days o JOIN category_days c
    ON o.category IS NOT DISTINCT FROM c.category AND o.publish_date = c.publish_date
  GROUP BY o.source, o.category
)
SELECT source, category, CAST(days AS BIGINT) AS days, CAST(articles AS BIGINT) AS articles,
       CAST(peer_articles AS BIGINT) AS peer_articles,
       CAST(pos AS DOUBLE) / articles AS positive_share,
       CAST(peer_pos AS DOUBLE) / peer_articles AS peer_positive_share,
       CAST(neg AS DOUBLE) / articles AS negative_share,
       CAST(peer_neg AS DOUBLE) / peer_articles AS peer_negative_share,
       CAST(pos AS DOUBLE) / articles - CAST(peer_pos AS DOUBLE) / peer_articles AS positive_gap,
       CAST(neg AS DOUBLE) / articles - CAST(peer_neg AS DOUBLE) / peer_articles AS negative_gap
FROM totals
