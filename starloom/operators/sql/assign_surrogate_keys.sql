SELECT id, fingerprint(user_guid) AS user_sk, fingerprint(url) AS content_sk, fingerprint(ip) AS location_sk,
       fingerprint(banner_name || coalesce(banner_size, '')) AS banner_sk
FROM staging_raw_events
