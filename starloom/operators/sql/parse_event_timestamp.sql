SELECT id, issue_date,
       CASE WHEN issue_date IS NULL THEN 'missing' WHEN malformed THEN 'malformed' ELSE 'valid' END AS state,
       event_timestamp, date_key, time_sk
FROM ({{timed_rows raw_events}})
