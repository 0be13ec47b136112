SELECT id, user_guid, user_sk, ip, location_sk, url, content_sk
FROM staging_raw_events
LEFT JOIN dim_user ON user_guid = user_id
LEFT JOIN dim_location ON ip = ip_address
LEFT JOIN dim_content USING (url)
