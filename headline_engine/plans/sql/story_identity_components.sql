WITH RECURSIVE edges AS (
  SELECT DISTINCT article_id AS id, url FROM bronze_news WHERE article_id IS NOT NULL AND url IS NOT NULL
), reach(id, url) AS (
  SELECT id, url FROM edges
  UNION
  SELECT r.id, e2.url
  FROM reach r JOIN edges e1 ON e1.url = r.url JOIN edges e2 ON e2.id = e1.id
), per_id AS (
  SELECT id, min(url) AS story_url, count(DISTINCT url) AS component_urls FROM reach GROUP BY id
), sizes AS (
  SELECT story_url, count(*) AS component_ids FROM per_id GROUP BY story_url
), ids AS (
  SELECT DISTINCT article_id AS id FROM bronze_news WHERE article_id IS NOT NULL
)
SELECT p.id AS article_id, p.story_url, CAST(s.component_ids AS BIGINT) AS component_ids,
       CAST(p.component_urls AS BIGINT) AS component_urls
FROM per_id p JOIN sizes s ON s.story_url = p.story_url
UNION ALL
SELECT i.id, CAST(NULL AS VARCHAR), CAST(1 AS BIGINT), CAST(0 AS BIGINT)
FROM ids i WHERE i.id NOT IN (SELECT id FROM edges)
