WITH cleaned AS ({{cleaned_records raw_events}}),
facts AS ({{utc_facts}}),
compared AS (
    SELECT id, batch_id, (SELECT count(*) FROM facts WHERE event_id = id) AS stored,
           EXISTS (FROM facts f
                   WHERE f.event_id = r.id AND f.event_name IS NOT DISTINCT FROM r.event
                     AND f.element_id IS NOT DISTINCT FROM r.element_id
                     AND f.event_timestamp IS NOT DISTINCT FROM r.event_timestamp
                     AND f.unit_value IS NOT DISTINCT FROM r.unit_value) AS agrees
    FROM ({{timed_rows cleaned}}) AS r
    WHERE id IS NOT NULL)
SELECT id AS event_id, count(*) AS deliveries, min(batch_id) AS first_batch, max(batch_id) AS last_batch,
       max(stored) AS stored_rows,
       CASE WHEN max(stored) = 0 THEN 'not_loaded' WHEN bool_and(agrees) THEN 'same' ELSE 'changed' END AS state
FROM compared
GROUP BY id
