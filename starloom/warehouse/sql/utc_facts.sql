SELECT * REPLACE (timezone('UTC', event_timestamp) AS event_timestamp) FROM fact_events
