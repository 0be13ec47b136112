SELECT raw_id AS id, banner_id, banner_name, banner_size FROM ({{cleaned_records raw_events}})
