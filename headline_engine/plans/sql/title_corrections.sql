WITH rows AS (
  SELECT url, trim(title, ' ') AS title, ingested_at FROM bronze_news
  WHERE url IS NOT NULL AND title IS NOT NULL
), ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY url ORDER BY ingested_at ASC NULLS LAST, title ASC) AS first_rank,
         row_number() OVER (PARTITION BY url ORDER BY ingested_at DESC NULLS LAST, title DESC) AS last_rank
  FROM rows
)
SELECT url,
       CAST(count(DISTINCT title) AS BIGINT) AS distinct_titles,
       CAST(count(*) AS BIGINT) AS sightings,
       max(title) FILTER (WHERE first_rank = 1) AS first_title,
       max(title) FILTER (WHERE last_rank = 1) AS last_title,
       max(ingested_at) FILTER (WHERE first_rank = 1) AS first_ingested,
       max(ingested_at) FILTER (WHERE last_rank = 1) AS last_ingested
FROM ranked
GROUP BY url
HAVING count(DISTINCT title) >= 2
