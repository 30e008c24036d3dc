SELECT trim(lower(source), ' ') AS source_clean,
       CAST(count(DISTINCT source) AS BIGINT) AS variants,
       list_sort(list(DISTINCT source)) AS spellings,
       CAST(count(*) AS BIGINT) AS rows
FROM bronze_news WHERE source IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT source) >= 2
