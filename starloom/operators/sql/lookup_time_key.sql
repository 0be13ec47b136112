SELECT id, issue_date, date_key, time_sk FROM ({{timed_rows staging_raw_events}})
