WITH m AS (
  SELECT "partition", "offset", key, TRY(decode(value)) AS v FROM news_messages
), j AS (
  SELECT *, CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS o FROM m
)
SELECT "partition", "offset", TRY(decode(key)) AS key_text,
       json_extract_string(o, '$.article_id') AS article_id,
       json_extract_string(o, '$.title') AS title,
       json_extract_string(o, '$.description') AS description,
       json_extract_string(o, '$.url') AS url,
       json_extract_string(o, '$.source') AS source,
       json_extract_string(o, '$.category') AS category,
       json_extract_string(o, '$.author') AS author,
       json_extract_string(o, '$.published_at') AS published_at,
       json_extract_string(o, '$.ingested_at') AS ingested_at
FROM j
