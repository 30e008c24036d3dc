WITH rows AS (
  SELECT trim(lower(source), ' ') AS source_clean,
         CAST(try_strptime(substr(ingested_at, 1, 10), '%Y-%m-%d') AS DATE) AS day
  FROM bronze_news WHERE source IS NOT NULL
), daily AS (
  SELECT source_clean, day, count(*) AS sightings FROM rows WHERE day IS NOT NULL GROUP BY 1, 2
), spans AS (
  SELECT source_clean, min(day) AS first_day, max(day) AS last_day FROM daily GROUP BY 1
), calendar AS (
  SELECT source_clean, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS day FROM spans
), filled AS (
  SELECT c.source_clean, c.day, CAST(coalesce(d.sightings, 0) AS BIGINT) AS sightings
  FROM calendar c LEFT JOIN daily d ON d.source_clean = c.source_clean AND d.day = c.day
), judged AS (
  SELECT *,
         count(*) OVER w AS window_days,
         min(sightings) OVER w AS trailing_min,
         max(sightings) OVER w AS trailing_max,
         avg(sightings) OVER w AS trailing_avg
  FROM filled
  WINDOW w AS (PARTITION BY source_clean ORDER BY day
               RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
SELECT source_clean, day, sightings, trailing_min, trailing_max, trailing_avg,
       CASE WHEN sightings < trailing_min THEN 'low' ELSE 'high' END AS kind
FROM judged
WHERE window_days = 7 AND (sightings < trailing_min OR sightings > trailing_max)
