SELECT *, count(*) OVER (PARTITION BY event_id) - 1 AS removed_rows
FROM ({{utc_facts}})
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY event_timestamp, time_sk, user_sk, content_sk, banner_sk,
                           location_sk, event_name, element_id, unit_name, unit_value) = 1
