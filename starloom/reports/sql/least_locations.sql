SELECT DISTINCT ON (location_sk) * FROM dim_location ORDER BY ALL
