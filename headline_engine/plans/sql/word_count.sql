SELECT DISTINCT description, CAST(coalesce(len(string_split(description, ' ')), -1) AS INTEGER) AS word_count
FROM bronze_news
