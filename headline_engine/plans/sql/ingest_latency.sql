WITH parsed AS (
  SELECT url, category,
         CASE WHEN regexp_matches(published_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$')
              THEN try_strptime(published_at, '%Y-%m-%dT%H:%M:%SZ') END AS published,
         CASE WHEN regexp_matches(ingested_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$')
              THEN try_strptime(substr(ingested_at, 1, 19), '%Y-%m-%dT%H:%M:%S')
                   + to_microseconds(CAST(rpad(coalesce(nullif(regexp_extract(ingested_at, '\.([0-9]+)$', 1), ''), '0'), 6, '0') AS BIGINT))
         END AS seen
  FROM bronze_news
  WHERE url IS NOT NULL
), firsts AS (
  SELECT url, category, seen,
         row_number() OVER (PARTITION BY url ORDER BY seen ASC, category ASC NULLS LAST) AS rn
  FROM parsed
  WHERE seen IS NOT NULL
), stories AS (
  SELECT url, min(published) AS published FROM parsed GROUP BY url
), lags AS (
  SELECT f.category,
         CAST(s.published AS DATE) AS publish_date,
         epoch_us(f.seen) - epoch_us(s.published) AS lag_us,
         CAST(floor((epoch_us(f.seen) - epoch_us(s.published)) / 1000000.0) AS BIGINT) AS lag_whole
  FROM stories s JOIN firsts f ON f.url = s.url AND f.rn = 1
  WHERE s.published IS NOT NULL
)
SELECT category, publish_date,
       CAST(count(*) AS BIGINT) AS stories,
       CAST(sum(lag_us) AS DOUBLE) / count(*) / 1000000.0 AS avg_lag_s,
       max(lag_whole) AS max_lag_s,
       CAST(count(*) FILTER (WHERE lag_us > 21600000000) AS BIGINT) AS late_stories
FROM lags
GROUP BY category, publish_date
