WITH words AS (
  SELECT list(word) FILTER (WHERE polarity = 'positive') AS pos,
         list(word) FILTER (WHERE polarity = 'negative') AS neg
  FROM sentiment_words
), tokenized AS (
  SELECT g.category, g.sentiment_label AS gold_label, CASE WHEN g.description IS NULL OR length(regexp_replace(regexp_replace(g.description, '^[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ''), '[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '')) < 5 THEN NULL
            ELSE regexp_extract_all(lower(substr(g.description, 1, 512)), '[a-z]+') END AS tokens FROM gold_news g
), counted AS (
  SELECT t.*, len(list_filter(coalesce(tokens, []), lambda x: list_contains(coalesce(pos, []), x))) AS p,
         len(list_filter(coalesce(tokens, []), lambda x: list_contains(coalesce(neg, []), x))) AS n FROM tokenized t, words
), labelled AS (
  SELECT category, gold_label,
         CASE WHEN tokens IS NULL THEN 'NEUTRAL'
              WHEN p > n THEN 'POSITIVE' WHEN p < n THEN 'NEGATIVE' ELSE 'NEUTRAL' END AS lexicon_label
  FROM counted
)
SELECT category, gold_label, lexicon_label, CAST(count(*) AS BIGINT) AS row_count
FROM labelled GROUP BY 1, 2, 3
