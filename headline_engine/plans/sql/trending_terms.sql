WITH words AS (
  SELECT CAST(timezone('UTC', published_at) AS DATE) AS publish_date, category,
         unnest(list_distinct(list_transform(regexp_extract_all(title, '\p{L}{3,}'), lambda w: lower(w)))) AS term
  FROM gold_news
  WHERE title IS NOT NULL AND published_at IS NOT NULL
), daily AS (
  SELECT publish_date, category, term, count(*) AS articles FROM words GROUP BY ALL
), compared AS (
  SELECT *, CAST(coalesce(sum(articles) OVER (
           PARTITION BY category, term ORDER BY publish_date
           RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING), 0) AS BIGINT) AS previous
  FROM daily
), risen AS (
  SELECT *, 7.0::DOUBLE * (articles + 1) / (previous + 7) AS rise FROM compared
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY publish_date, category ORDER BY rise DESC, articles DESC, term) AS rank
  FROM risen
)
SELECT publish_date, category, rank, term, articles, previous, rise FROM ranked WHERE rank <= 10
