WITH m AS (
  SELECT "partition", "offset", "timestamp", key, value, TRY(decode(value)) AS v FROM news_messages
), j AS (
  SELECT *, CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS o,
         TRY(decode(key)) AS key_text
  FROM m
), r AS (
  SELECT "partition", "offset", "timestamp",
         CASE WHEN value IS NULL THEN 'null_value'
              WHEN o IS NULL THEN 'bad_json'
              WHEN coalesce(json_extract_string(o, '$.article_id'), '') = '' THEN 'missing_id'
              WHEN key_text IS NULL OR key_text <> json_extract_string(o, '$.article_id') THEN 'key_mismatch'
         END AS reason
  FROM j
)
SELECT "partition", "offset", timezone('UTC', "timestamp") AS "timestamp", reason FROM r WHERE reason IS NOT NULL
