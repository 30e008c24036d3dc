SELECT sentiment_label, CAST(count(*) AS BIGINT) AS label_count FROM gold_news GROUP BY sentiment_label
