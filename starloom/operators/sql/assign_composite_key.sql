SELECT id, banner_name, banner_size, fingerprint(banner_name || coalesce(banner_size, '')) AS banner_sk,
       fingerprint(length(banner_name) || ':' || banner_name || coalesce(banner_size, '')) AS delimited_banner_sk
FROM staging_raw_events
