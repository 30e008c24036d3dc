SELECT article_id, title, source, category,
       trim(title, ' ') AS title_clean,
       trim(lower(source), ' ') AS source_clean,
       trim(lower(category), ' ') AS category_clean
FROM bronze_news
