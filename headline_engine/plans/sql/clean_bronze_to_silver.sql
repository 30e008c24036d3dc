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
