WITH silver AS (
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY article_id
    ORDER BY ingested_at ASC NULLS LAST, category ASC NULLS LAST, title ASC NULLS LAST,
             description ASC NULLS LAST, url ASC NULLS LAST, source ASC NULLS LAST,
             author ASC NULLS LAST, published_at ASC NULLS LAST, load_timestamp ASC NULLS LAST) AS rn
  FROM bronze_news
)
SELECT article_id, trim(title, ' ') AS title, description, url,
       trim(lower(source), ' ') AS source, trim(lower(category), ' ') AS category, author,
       CASE WHEN regexp_matches(published_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$')
            THEN try_strptime(published_at, '%Y-%m-%dT%H:%M:%SZ') END AS published_at,
       CAST(coalesce(len(string_split(description, ' ')), -1) AS INTEGER) AS word_count,
       DATE '2026-07-01' AS processing_date
FROM ranked
WHERE rn = 1 AND title IS NOT NULL AND length(title) >= 11 AND url IS NOT NULL
), staged AS (
  SELECT * FROM silver WHERE title IS NOT NULL AND published_at IS NOT NULL
), pairs AS (
  SELECT source, category, count(*) AS n FROM staged GROUP BY source, category
), per_source AS (
  SELECT source, count(*) AS k FROM pairs GROUP BY source
), fact AS (
  SELECT s.category, CAST(s.published_at AS DATE) AS publish_date,
         CASE WHEN p.k IS NULL THEN 1 ELSE p.k END AS copies
  FROM staged s LEFT JOIN per_source p ON s.source = p.source
)
SELECT 'silver' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM silver
UNION ALL SELECT 'gold', CAST(count(*) AS BIGINT) FROM silver
UNION ALL SELECT 'stg_daily_sentiment', CAST(count(*) AS BIGINT) FROM (
  SELECT DISTINCT CAST(published_at AS DATE), category FROM silver)
UNION ALL SELECT 'stg_articles', CAST(count(*) AS BIGINT) FROM staged
UNION ALL SELECT 'dim_sources', CAST(count(*) AS BIGINT) FROM pairs
UNION ALL SELECT 'fact_articles', CAST(sum(copies) AS BIGINT) FROM fact
UNION ALL SELECT 'agg_daily_trends', CAST(count(*) AS BIGINT) FROM (
  SELECT DISTINCT publish_date, category FROM fact)
UNION ALL SELECT 'dq_report', CAST(5 AS BIGINT)
