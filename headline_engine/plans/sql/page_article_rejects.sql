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
), article_rejects AS (
  SELECT page_id, position,
         CASE WHEN coalesce(json_extract_string(e, '$.title'), '') = '' THEN 'missing_title'
              WHEN coalesce(json_extract_string(e, '$.url'), '') = '' THEN 'missing_url'
              WHEN NOT (json_type(e, '$.source') = 'OBJECT' AND json_type(e, '$.source.name') IS NOT NULL)
                THEN 'bad_source' END AS reason,
         json_extract_string(e, '$.title') AS title,
         json_extract_string(e, '$.url') AS url
  FROM elems
)
SELECT * FROM article_rejects WHERE reason IS NOT NULL
UNION ALL
SELECT p.page_id, CAST(NULL AS INTEGER) AS position,
       CASE WHEN json_valid(n.body) THEN 'no_articles' ELSE 'bad_json' END AS reason,
       CAST(NULL AS VARCHAR) AS title, CAST(NULL AS VARCHAR) AS url
FROM pages p JOIN news_pages n ON n.page_id = p.page_id
WHERE p.arts IS NULL
