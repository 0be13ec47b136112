-- What each batch of the relation "delivered" adds to each table. Its rows carry "batch" and "strict".
-- The argument is the function that makes surrogate keys; any will do where only counts matter.
timed AS ({{timed_rows delivered}}),
new_users AS (
    SELECT DISTINCT batch, {{}}(user_guid) AS user_sk, user_guid AS user_id
    FROM timed ANTI JOIN dim_user ON user_guid = dim_user.user_id
    WHERE user_guid IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY user_guid ORDER BY batch) = 1),
new_locations AS (
    SELECT DISTINCT batch, {{}}(ip) AS location_sk, ip AS ip_address, country, city
    FROM timed ANTI JOIN dim_location ON ip = dim_location.ip_address
    WHERE ip IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY ip ORDER BY batch) = 1),
new_banners AS (
    SELECT DISTINCT batch, {{}}(concat(banner_name, banner_size)) AS banner_sk, banner_name, banner_size
    FROM timed ANTI JOIN dim_banner AS stored
         ON timed.banner_name = stored.banner_name AND ifnull(timed.banner_size, '') = ifnull(stored.banner_size, '')
    WHERE banner_name IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY banner_name, ifnull(banner_size, '') ORDER BY batch) = 1),
new_contents AS (
    SELECT DISTINCT batch, {{}}(url) AS content_sk, url, sentiment, entities, category_l1, category_l2, category_l3
    FROM timed ANTI JOIN dim_content USING (url)
    WHERE url IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY url ORDER BY batch) = 1),
all_users AS (FROM dim_user UNION ALL SELECT * EXCLUDE (batch) FROM new_users),
all_locations AS (FROM dim_location UNION ALL SELECT * EXCLUDE (batch) FROM new_locations),
all_banners AS (FROM dim_banner UNION ALL SELECT * EXCLUDE (batch) FROM new_banners),
all_contents AS (FROM dim_content UNION ALL SELECT * EXCLUDE (batch) FROM new_contents),
refused AS (SELECT DISTINCT batch FROM timed WHERE strict AND malformed AND id IS NOT NULL),
loadable AS (
    SELECT *
    FROM timed ANTI JOIN refused USING (batch) ANTI JOIN fact_events ON id = event_id
    WHERE id IS NOT NULL AND NOT malformed
    QUALIFY rank() OVER (PARTITION BY id ORDER BY batch) = 1),
new_facts AS (
    SELECT batch, id AS event_id, event_timestamp, time_sk, user_sk, content_sk, banner_sk, location_sk,
           event AS event_name, element_id, unit_name, unit_value
    FROM loadable
    LEFT JOIN all_users ON user_guid = user_id
    LEFT JOIN all_locations ON ip = ip_address
    LEFT JOIN all_contents USING (url)
    LEFT JOIN all_banners AS stored
         ON loadable.banner_name = stored.banner_name AND ifnull(loadable.banner_size, '') = ifnull(stored.banner_size, '')),
insertions AS (
    SELECT batch, 'dim_user' AS table_name FROM new_users
    UNION ALL SELECT batch, 'dim_location' FROM new_locations
    UNION ALL SELECT batch, 'dim_banner' FROM new_banners
    UNION ALL SELECT batch, 'dim_content' FROM new_contents
    UNION ALL SELECT batch, 'fact_events' FROM new_facts),
sizes AS (
    SELECT *, (SELECT count(*) FROM insertions WHERE insertions.table_name = counted.table_name) AS added
    FROM (SELECT 'dim_user' AS table_name, count(*) AS stored FROM dim_user
          UNION ALL SELECT 'dim_location', count(*) FROM dim_location
          UNION ALL SELECT 'dim_banner', count(*) FROM dim_banner
          UNION ALL SELECT 'dim_content', count(*) FROM dim_content
          UNION ALL SELECT 'fact_events', count(*) FROM fact_events) AS counted)
