SELECT raw_id AS id, event, amount, unit_name, unit_value FROM ({{cleaned_records raw_events}})
