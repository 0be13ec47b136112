WITH delivered AS (SELECT *, 1 AS batch, false AS strict FROM ({{cleaned_records raw_events}})),
{{inserted_rows length}}
SELECT table_name, added AS written FROM sizes
UNION ALL SELECT 'staging_raw_events', count(*) FROM timed
UNION ALL SELECT 'quarantined_events', count(*) FROM timed WHERE malformed
