SELECT url, CAST(count(DISTINCT article_id) AS BIGINT) AS id_count, CAST(count(*) AS BIGINT) AS sightings,
       min(ingested_at) AS first_ingested, max(ingested_at) AS last_ingested, md5(url) AS stable_id
FROM bronze_news WHERE url IS NOT NULL AND article_id IS NOT NULL
GROUP BY url HAVING count(DISTINCT article_id) >= 2
