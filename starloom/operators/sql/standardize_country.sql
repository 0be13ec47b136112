SELECT raw_id AS id, raw_country, country FROM ({{cleaned_records raw_events}})
