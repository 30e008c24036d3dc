WITH rows AS (
  SELECT *, CAST(try_strptime(substr(ingested_at, 1, 10), '%Y-%m-%d') AS DATE) AS ingest_date
  FROM bronze_news WHERE ingested_at IS NOT NULL
), copies AS (
  SELECT ingest_date, article_id, title, description, url, source, category, author, published_at, ingested_at,
         count(*) AS copies
  FROM rows
  GROUP BY ALL
)
SELECT ingest_date,
       CAST(sum(copies) AS BIGINT) AS sightings,
       CAST(count(DISTINCT url) AS BIGINT) AS stories,
       CAST(count(DISTINCT article_id) AS BIGINT) AS ids,
       CAST(sum(copies - 1) AS BIGINT) AS repeats,
       CAST(sum(copies) AS DOUBLE) / count(DISTINCT url) AS sightings_per_story
FROM copies GROUP BY ingest_date
