WITH rows AS (
  SELECT row_number() OVER () AS rid, source, published_at, author
  FROM gold_news
  WHERE author IS NOT NULL AND author <> 'unknown'
), names AS (
  SELECT DISTINCT rid, trim(n, ' ') AS author_name, source, published_at
  FROM rows, unnest(string_split(author, ', ')) AS t(n)
  WHERE trim(n, ' ') <> ''
)
SELECT author_name,
       CAST(count(*) AS BIGINT) AS articles,
       CAST(count(DISTINCT source) AS BIGINT) AS sources,
       timezone('UTC', min(published_at)) AS first_published,
       timezone('UTC', max(published_at)) AS last_published
FROM names
GROUP BY author_name
