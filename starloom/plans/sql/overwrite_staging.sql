SELECT {{staging_columns}} FROM ({{cleaned_records raw_events}}) WHERE batch_id = (SELECT max(batch_id) FROM raw_events)
UNION ALL SELECT * FROM staging_raw_events WHERE NOT EXISTS (FROM raw_events)
