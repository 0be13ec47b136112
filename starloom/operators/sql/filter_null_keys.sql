SELECT id, ip AS ip_address, country, city FROM staging_raw_events WHERE ip IS NOT NULL
