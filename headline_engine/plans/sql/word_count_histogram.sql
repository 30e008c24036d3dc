SELECT category,
       CAST(CASE WHEN word_count = -1 THEN -1
                 WHEN word_count >= 100 THEN 100
                 WHEN word_count >= 0 THEN (word_count // 10) * 10
                 ELSE word_count END AS INTEGER) AS bucket_low,
       CAST(count(*) AS BIGINT) AS articles
FROM gold_news GROUP BY 1, 2
