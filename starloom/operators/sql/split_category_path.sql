SELECT raw_id AS id, category, category_l1, category_l2, category_l3 FROM ({{cleaned_records raw_events}})
