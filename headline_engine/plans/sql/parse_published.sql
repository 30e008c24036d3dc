SELECT DISTINCT published_at, CASE WHEN regexp_matches(published_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$')
            THEN try_strptime(published_at, '%Y-%m-%dT%H:%M:%SZ') END AS published_ts FROM bronze_news
