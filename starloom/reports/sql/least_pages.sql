SELECT DISTINCT ON (content_sk) * FROM dim_content ORDER BY ALL
