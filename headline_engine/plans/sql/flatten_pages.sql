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
SELECT page_id, category, timezone('UTC', fetched_at) AS fetched_at, position,
       json_extract_string(e, '$.title') AS title,
       json_extract_string(e, '$.description') AS description,
       json_extract_string(e, '$.url') AS url,
       json_extract_string(e, '$.author') AS author,
       json_extract_string(e, '$.publishedAt') AS published_at,
       CASE WHEN json_type(e, '$.source') = 'OBJECT' THEN json_extract_string(e, '$.source.name') END AS source_name
FROM elems
