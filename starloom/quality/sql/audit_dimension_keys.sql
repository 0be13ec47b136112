WITH members AS (
    SELECT 'dim_location' AS dimension, location_sk AS surrogate_key, [ip_address] AS natural_key FROM dim_location
    UNION ALL SELECT 'dim_banner', banner_sk, [banner_name, ifnull(banner_size, '')] FROM dim_banner
    UNION ALL SELECT 'dim_content', content_sk, [url] FROM dim_content),
shared AS (
    SELECT dimension, surrogate_key, count(*) AS dimension_rows, count(DISTINCT natural_key) AS natural_keys
    FROM members GROUP BY ALL HAVING count(*) > 1),
used AS (
    SELECT 'dim_location' AS dimension, location_sk AS surrogate_key, event_id FROM fact_events
    UNION ALL SELECT 'dim_banner', banner_sk, event_id FROM fact_events
    UNION ALL SELECT 'dim_content', content_sk, event_id FROM fact_events)
SELECT dimension, surrogate_key, if(natural_keys > 1, 'collision', 'conflict') AS problem, dimension_rows,
       natural_keys, count(event_id) AS fact_rows, count(DISTINCT event_id) AS events
FROM shared LEFT JOIN used USING (dimension, surrogate_key)
GROUP BY ALL
