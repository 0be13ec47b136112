SELECT DISTINCT ON (banner_sk) * FROM dim_banner ORDER BY ALL
