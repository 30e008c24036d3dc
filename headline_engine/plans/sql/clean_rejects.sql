WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY article_id
    ORDER BY ingested_at ASC NULLS LAST, category ASC NULLS LAST, title ASC NULLS LAST,
             description ASC NULLS LAST, url ASC NULLS LAST, source ASC NULLS LAST,
             author ASC NULLS LAST, published_at ASC NULLS LAST, load_timestamp ASC NULLS LAST) AS rn
  FROM bronze_news
)
SELECT article_id, title, description, url, source, category, author, published_at, ingested_at,
       timezone('UTC', load_timestamp) AS load_timestamp,
       CASE WHEN rn > 1 THEN 'duplicate'
            WHEN title IS NULL OR length(title) < 11 THEN 'short_title'
            ELSE 'missing_url' END AS reason
FROM ranked
WHERE rn > 1 OR NOT (title IS NOT NULL AND length(title) >= 11 AND url IS NOT NULL)
