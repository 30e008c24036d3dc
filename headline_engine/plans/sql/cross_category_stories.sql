SELECT url, list_sort(list(DISTINCT category)) AS categories, CAST(count(*) AS BIGINT) AS sightings
FROM bronze_news WHERE url IS NOT NULL AND category IS NOT NULL
GROUP BY url HAVING count(DISTINCT category) >= 2
