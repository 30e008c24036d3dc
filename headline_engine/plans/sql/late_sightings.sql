WITH parsed AS (
  SELECT article_id, url, category,
         CASE WHEN regexp_matches(published_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$')
              THEN try_strptime(published_at, '%Y-%m-%dT%H:%M:%SZ') END AS published_ts,
         CASE WHEN regexp_matches(ingested_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$')
              THEN try_strptime(substr(ingested_at, 1, 19), '%Y-%m-%dT%H:%M:%S')
                   + to_microseconds(CAST(rpad(coalesce(nullif(regexp_extract(ingested_at, '\.([0-9]+)$', 1), ''), '0'), 6, '0') AS BIGINT))
         END AS ingested_ts
  FROM bronze_news
), lagged AS (
  SELECT *, CAST(floor((epoch_us(ingested_ts) - epoch_us(published_ts)) / 1000000.0) AS BIGINT) AS lag_s
  FROM parsed
  WHERE published_ts IS NOT NULL AND ingested_ts IS NOT NULL
)
SELECT article_id, url, category, published_ts, ingested_ts, lag_s,
       CASE WHEN lag_s > 86400 THEN 'late' ELSE 'early' END AS kind
FROM lagged
WHERE lag_s > 86400 OR lag_s < 0
