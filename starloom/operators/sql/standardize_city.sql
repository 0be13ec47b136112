SELECT raw_id AS id, raw_city, city FROM ({{cleaned_records raw_events}})
