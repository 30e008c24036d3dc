WITH silver AS (
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY article_id
    ORDER BY ingested_at ASC NULLS LAST, category ASC NULLS LAST, title ASC NULLS LAST,
             description ASC NULLS LAST, url ASC NULLS LAST, source ASC NULLS LAST,
             author ASC NULLS LAST, published_at ASC NULLS LAST, load_timestamp ASC NULLS LAST) AS rn
  FROM bronze_news
)
SELECT article_id, trim(title, ' ') AS title, description, url,
       trim(lower(source), ' ') AS source, trim(lower(category), ' ') AS category, author,
       CASE WHEN regexp_matches(published_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$')
            THEN try_strptime(published_at, '%Y-%m-%dT%H:%M:%SZ') END AS published_at,
       CAST(coalesce(len(string_split(description, ' ')), -1) AS INTEGER) AS word_count,
       DATE '2026-07-01' AS processing_date
FROM ranked
WHERE rn = 1 AND title IS NOT NULL AND length(title) >= 11 AND url IS NOT NULL
), words AS (
  SELECT list(word) FILTER (WHERE polarity = 'positive') AS pos,
         list(word) FILTER (WHERE polarity = 'negative') AS neg
  FROM sentiment_words
), tokenized AS (
  SELECT s.*, CASE WHEN s.description IS NULL OR length(regexp_replace(regexp_replace(s.description, '^[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ''), '[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '')) < 5 THEN NULL
            ELSE regexp_extract_all(lower(substr(s.description, 1, 512)), '[a-z]+') END AS tokens FROM silver s
), counted AS (
  SELECT t.*, len(list_filter(coalesce(tokens, []), lambda x: list_contains(coalesce(pos, []), x))) AS p,
         len(list_filter(coalesce(tokens, []), lambda x: list_contains(coalesce(neg, []), x))) AS n FROM tokenized t, words
)
SELECT article_id, title, description, url, source, category, author, published_at, word_count, processing_date,
       CASE WHEN tokens IS NULL THEN 'NEUTRAL'
            WHEN p > n THEN 'POSITIVE' WHEN p < n THEN 'NEGATIVE' ELSE 'NEUTRAL' END AS sentiment_label,
       CAST(CASE WHEN tokens IS NULL THEN 0.5
                 ELSE (greatest(p, n) + 1)::DOUBLE / (p + n + 2) END AS FLOAT) AS sentiment_score
FROM counted
