WITH delivered AS (SELECT *, 1 AS batch, false AS strict FROM staging_raw_events),
{{inserted_rows fingerprint}}
