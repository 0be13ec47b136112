SELECT {{staging_columns}} FROM ({{cleaned_records raw_events}})
