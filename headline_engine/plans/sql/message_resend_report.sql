SELECT CAST(key AS VARCHAR) AS key_text, CAST(count(*) AS BIGINT) AS copies,
       min("offset") AS first_offset, max("offset") AS last_offset,
       timezone('UTC', min("timestamp")) AS first_sent, timezone('UTC', max("timestamp")) AS last_sent
FROM news_messages WHERE key IS NOT NULL AND value IS NOT NULL
GROUP BY key, value HAVING count(*) >= 2
