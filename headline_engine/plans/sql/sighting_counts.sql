SELECT url, CAST(count(*) AS BIGINT) AS sightings,
       CAST(count(DISTINCT article_id) AS BIGINT) AS distinct_ids,
       CAST(count(DISTINCT category) AS BIGINT) AS categories,
       min(ingested_at) AS first_ingested, max(ingested_at) AS last_ingested
FROM bronze_news WHERE url IS NOT NULL GROUP BY url
