SELECT dimension, natural_key, surrogate_key, country, city, sentiment, entities, category_l1, category_l2, category_l3,
       count(*) OVER (PARTITION BY dimension, natural_key) - 1 AS removed_rows
FROM (SELECT 'dim_location' AS dimension, ip_address AS natural_key, location_sk AS surrogate_key, * FROM dim_location
      UNION ALL BY NAME
      SELECT 'dim_content' AS dimension, url AS natural_key, content_sk AS surrogate_key, * FROM dim_content)
QUALIFY row_number() OVER (PARTITION BY dimension, natural_key ORDER BY surrogate_key, country, city, sentiment,
                           entities, category_l1, category_l2, category_l3) = 1
