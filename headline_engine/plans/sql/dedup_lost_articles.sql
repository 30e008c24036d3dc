WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY article_id
    ORDER BY ingested_at ASC NULLS LAST, category ASC NULLS LAST, title ASC NULLS LAST,
             description ASC NULLS LAST, url ASC NULLS LAST, source ASC NULLS LAST,
             author ASC NULLS LAST, published_at ASC NULLS LAST, load_timestamp ASC NULLS LAST) AS rn
  FROM bronze_news
)
, flagged AS (
  SELECT *, (title IS NOT NULL AND length(title) >= 11 AND url IS NOT NULL) AS ok FROM ranked
), per_id AS (
  SELECT article_id,
         max(title) FILTER (WHERE rn = 1) AS survivor_title,
         bool_or(ok) FILTER (WHERE rn = 1) AS survivor_ok,
         count(*) FILTER (WHERE ok) AS passing_rows,
         min(rn) FILTER (WHERE ok) AS first_passing
  FROM flagged GROUP BY article_id
)
SELECT p.article_id, p.survivor_title, f.title AS passing_title, CAST(p.passing_rows AS BIGINT) AS passing_rows
FROM per_id p JOIN flagged f
  ON f.article_id IS NOT DISTINCT FROM p.article_id AND f.rn = p.first_passing
WHERE NOT p.survivor_ok AND p.passing_rows > 0
