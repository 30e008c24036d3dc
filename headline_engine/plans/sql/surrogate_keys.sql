SELECT article_id,
       md5(coalesce(url, title || strftime(timezone('UTC', published_at), '%Y-%m-%d %H:%M:%S'))) AS article_key,
       md5(source) AS source_key
FROM gold_news
