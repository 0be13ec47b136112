WITH delivered AS (SELECT *, batch_id AS batch, false AS strict FROM ({{cleaned_records raw_events}})),
{{inserted_rows fingerprint}},
batches AS (SELECT DISTINCT batch_id FROM raw_events),
members AS (
    SELECT NULL AS batch, 'dim_user' AS table_name, user_sk AS key FROM dim_user
    UNION ALL SELECT NULL, 'dim_location', location_sk FROM dim_location
    UNION ALL SELECT NULL, 'dim_banner', banner_sk FROM dim_banner
    UNION ALL SELECT NULL, 'dim_content', content_sk FROM dim_content
    UNION ALL SELECT NULL, 'dim_time', time_sk FROM ({{calendar_days}})
    UNION ALL SELECT batch, 'dim_user', user_sk FROM new_users
    UNION ALL SELECT batch, 'dim_location', location_sk FROM new_locations
    UNION ALL SELECT batch, 'dim_banner', banner_sk FROM new_banners
    UNION ALL SELECT batch, 'dim_content', content_sk FROM new_contents
    UNION ALL SELECT NULL, unnest(['dim_user', 'dim_location', 'dim_banner', 'dim_content']), NULL),
facts AS (
    SELECT NULL AS batch, event_id, event_timestamp FROM ({{utc_facts}})
    UNION ALL SELECT batch, event_id, event_timestamp FROM new_facts)
SELECT batch_id, table_name, NULL::DATE AS event_date, count(key) AS visible_rows, count(DISTINCT key) AS distinct_keys
FROM batches JOIN members ON batch IS NULL OR batch <= batch_id
GROUP BY ALL
UNION ALL
SELECT batch_id, 'fact_events', CAST(event_timestamp AS DATE), count(*), count(DISTINCT event_id)
FROM batches JOIN facts ON batch IS NULL OR batch <= batch_id
GROUP BY ALL
UNION ALL
SELECT batch, 'staging_raw_events', NULL, count(*), count(DISTINCT id) FROM delivered GROUP BY batch
