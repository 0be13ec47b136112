SELECT event_id, event_timestamp, event_name, element_id, unit_name, unit_value, user_id, url, sentiment,
       category_l1, category_l2, category_l3, banner_name, banner_size, ip_address, country, city,
       date, day_name, is_weekend
FROM ({{distinct_facts}})
LEFT JOIN dim_user USING (user_sk)
LEFT JOIN ({{least_pages}}) USING (content_sk)
LEFT JOIN ({{least_banners}}) USING (banner_sk)
LEFT JOIN ({{least_locations}}) USING (location_sk)
LEFT JOIN ({{calendar_days}}) USING (time_sk)
