WITH places AS (
    SELECT DISTINCT ON (ip) ip, country, city
    FROM staging_raw_events ANTI JOIN dim_location ON ip = ip_address
    ORDER BY id, country, city),
pages AS (
    SELECT DISTINCT ON (url) url, sentiment
    FROM staging_raw_events ANTI JOIN dim_content USING (url)
    ORDER BY id, sentiment),
chosen AS (
    SELECT DISTINCT ON (id) *
    FROM ({{timed_rows staging_raw_events}}) ANTI JOIN fact_events ON id = event_id
    WHERE id IS NOT NULL AND NOT malformed
    ORDER BY {{staging_columns}})
SELECT id AS event_id, event_timestamp, time_sk,
       coalesce((SELECT min(d.user_sk) FROM dim_user d WHERE user_id = user_guid), fingerprint(user_guid)) AS user_sk,
       coalesce((SELECT min(d.content_sk) FROM dim_content d WHERE d.url = chosen.url), fingerprint(url)) AS content_sk,
       coalesce((SELECT min(d.banner_sk) FROM dim_banner d
                 WHERE d.banner_name = chosen.banner_name AND ifnull(d.banner_size, '') = ifnull(chosen.banner_size, '')),
                fingerprint(banner_name || ifnull(banner_size, ''))) AS banner_sk,
       coalesce((SELECT min(d.location_sk) FROM dim_location d WHERE ip_address = chosen.ip), fingerprint(ip)) AS location_sk,
       event AS event_name, element_id, unit_name, unit_value, places.country, places.city, pages.sentiment
FROM chosen LEFT JOIN places USING (ip) LEFT JOIN pages USING (url)
