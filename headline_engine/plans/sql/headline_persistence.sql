WITH pages AS (
  SELECT page_id, category, fetched_at,
         CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.articles') = 'ARRAY'
              THEN json_extract(body, '$.articles') END AS arts
  FROM news_pages
), elems AS (
  SELECT page_id, category, fetched_at, CAST(r.i AS INTEGER) AS position,
         json_extract(arts, '$[' || r.i || ']') AS e
  FROM pages, range(CAST(json_array_length(arts) AS BIGINT)) AS r(i)
  WHERE arts IS NOT NULL
), listed AS (
  SELECT page_id, category, fetched_at, json_extract_string(e, '$.url') AS url FROM elems
)
SELECT category, url,
       CAST(count(DISTINCT page_id) AS BIGINT) AS pages,
       timezone('UTC', min(fetched_at)) AS first_fetched,
       timezone('UTC', max(fetched_at)) AS last_fetched,
       CAST(floor((epoch_us(max(fetched_at)) - epoch_us(min(fetched_at))) / 60000000.0) AS BIGINT) AS span_minutes
FROM listed
WHERE url IS NOT NULL AND url <> ''
GROUP BY category, url
