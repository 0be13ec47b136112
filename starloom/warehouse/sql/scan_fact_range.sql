SELECT event_id, event_timestamp, user_sk, banner_sk, event_name, unit_value
FROM ({{utc_facts}})
WHERE event_timestamp >= TIMESTAMP '2025-07-07 12:00:00' AND event_timestamp < TIMESTAMP '2025-07-14 06:00:00'
