SELECT 'dim_location' AS dimension, ip_address AS natural_key, attribute, value
FROM {{}}_locations UNPIVOT INCLUDE NULLS (value FOR attribute IN (country, city))
UNION ALL
SELECT 'dim_content', url, attribute, value
FROM (SELECT * REPLACE (CAST(if(sentiment = 0, 0, sentiment) AS VARCHAR) AS sentiment) FROM {{}}_pages)
     UNPIVOT INCLUDE NULLS (value FOR attribute IN (sentiment, entities, category_l1, category_l2, category_l3))
