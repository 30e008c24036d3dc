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
)
SELECT page_id, position,
       md5(json_extract_string(e, '$.url')) AS article_id,
       json_extract_string(e, '$.title') AS title,
       CASE WHEN json_type(e, '$.description') IS NULL THEN '' ELSE json_extract_string(e, '$.description') END AS description,
       json_extract_string(e, '$.url') AS url,
       json_extract_string(e, '$.source.name') AS source,
       category,
       CASE WHEN json_type(e, '$.author') IS NULL THEN 'unknown' ELSE json_extract_string(e, '$.author') END AS author,
       CASE WHEN json_type(e, '$.publishedAt') IS NULL THEN '' ELSE json_extract_string(e, '$.publishedAt') END AS published_at,
       strftime(timezone('UTC', fetched_at), '%Y-%m-%dT%H:%M:%S.%f') AS ingested_at
FROM elems
WHERE coalesce(json_extract_string(e, '$.title'), '') <> ''
  AND coalesce(json_extract_string(e, '$.url'), '') <> ''
  AND json_type(e, '$.source') = 'OBJECT'
  AND json_type(e, '$.source.name') IS NOT NULL
