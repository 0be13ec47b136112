SELECT id AS event_id, event_timestamp, time_sk, user_sk, content_sk, banner_sk, location_sk,
       event AS event_name, element_id, unit_name, unit_value
FROM ({{timed_rows staging_raw_events}}) AS staged
ANTI JOIN fact_events ON id = fact_events.event_id
LEFT JOIN dim_user ON user_guid = user_id
LEFT JOIN dim_location ON ip = ip_address
LEFT JOIN dim_content USING (url)
LEFT JOIN dim_banner AS stored
       ON staged.banner_name = stored.banner_name AND ifnull(staged.banner_size, '') = ifnull(stored.banner_size, '')
WHERE id IS NOT NULL AND NOT malformed
