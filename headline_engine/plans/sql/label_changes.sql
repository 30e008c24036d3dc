WITH words AS (
  SELECT list(word) FILTER (WHERE polarity = 'positive') AS pos,
         list(word) FILTER (WHERE polarity = 'negative') AS neg
  FROM sentiment_words
), tokenized AS (
  SELECT url, ingested_at, CASE WHEN description IS NULL OR length(regexp_replace(regexp_replace(description, '^[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ''), '[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '')) < 5 THEN NULL
            ELSE regexp_extract_all(lower(substr(description, 1, 512)), '[a-z]+') END AS tokens FROM bronze_news WHERE url IS NOT NULL
), counted AS (
  SELECT t.*, len(list_filter(coalesce(tokens, []), lambda x: list_contains(coalesce(pos, []), x))) AS p,
         len(list_filter(coalesce(tokens, []), lambda x: list_contains(coalesce(neg, []), x))) AS n FROM tokenized t, words
), labelled AS (
  SELECT url, ingested_at,
         CASE WHEN tokens IS NULL THEN 'NEUTRAL'
              WHEN p > n THEN 'POSITIVE' WHEN p < n THEN 'NEGATIVE' ELSE 'NEUTRAL' END AS label
  FROM counted
), ordered AS (
  SELECT *,
         row_number() OVER (PARTITION BY url ORDER BY ingested_at ASC NULLS LAST, label ASC) AS first_rank,
         row_number() OVER (PARTITION BY url ORDER BY ingested_at DESC NULLS LAST, label DESC) AS last_rank
  FROM labelled
)
SELECT url, list_sort(list(DISTINCT label)) AS labels, CAST(count(*) AS BIGINT) AS sightings,
       max(label) FILTER (WHERE first_rank = 1) AS first_label,
       max(label) FILTER (WHERE last_rank = 1) AS last_label
FROM ordered GROUP BY url HAVING count(DISTINCT label) >= 2
