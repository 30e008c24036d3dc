WITH pairs AS (
  SELECT trim(lower(source), ' ') AS source_clean, category, count(*) AS sightings
  FROM bronze_news WHERE source IS NOT NULL AND category IS NOT NULL
  GROUP BY 1, 2
)
SELECT source_clean, category, CAST(sightings AS BIGINT) AS sightings,
       CAST(sightings AS DOUBLE) / sum(sightings) OVER (PARTITION BY source_clean) AS share
FROM pairs
