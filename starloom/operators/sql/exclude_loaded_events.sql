SELECT * FROM staging_raw_events WHERE id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM fact_events WHERE event_id = id)
