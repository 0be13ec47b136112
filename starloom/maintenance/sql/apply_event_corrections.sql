WITH cleaned AS ({{cleaned_records raw_events}}),
corrections AS (
    SELECT id, {'event_timestamp': event_timestamp, 'time_sk': time_sk, 'event_name': event, 'element_id': element_id,
                'unit_name': unit_name, 'unit_value': unit_value} AS correction
    FROM ({{timed_rows cleaned}})
    WHERE NOT malformed
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_id DESC, event_timestamp, event, element_id, unit_value) = 1),
compared AS (
    SELECT *, struct_pack(event_timestamp, time_sk, event_name, element_id, unit_name, unit_value) AS was,
           coalesce(correction, was) AS now
    FROM ({{utc_facts}}) LEFT JOIN corrections ON id = event_id)
SELECT event_id, now.event_timestamp, now.time_sk, user_sk, content_sk, banner_sk, location_sk,
       now.event_name, now.element_id, now.unit_name, now.unit_value,
       CASE WHEN CAST(now.event_timestamp AS DATE) IS DISTINCT FROM CAST(was.event_timestamp AS DATE) THEN 'moved'
            WHEN now IS DISTINCT FROM was THEN 'updated' ELSE 'unchanged' END AS action
FROM compared
