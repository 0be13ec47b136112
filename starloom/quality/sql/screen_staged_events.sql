SELECT id, event, issue_date,
       CASE WHEN id IS NULL THEN 'no_id'
            WHEN id IN (SELECT event_id FROM fact_events) THEN 'already_loaded'
            WHEN malformed THEN 'bad_timestamp'
            ELSE 'new' END AS verdict,
       count(id) OVER (PARTITION BY id) AS copies
FROM ({{timed_rows staging_raw_events}})
