WITH delivered AS (SELECT *, 1 AS batch, false AS strict FROM ({{cleaned_records raw_events}})),
{{inserted_rows length}}
SELECT 1 AS run, table_name, added AS written, stored + added AS total_rows FROM sizes
UNION ALL SELECT 2, table_name, 0, stored + added FROM sizes
UNION ALL SELECT unnest([1, 2]), 'staging_raw_events', count(*), count(*) FROM raw_events
