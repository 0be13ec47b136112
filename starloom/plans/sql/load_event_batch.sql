WITH delivered AS (SELECT *, 1 AS batch, false AS strict FROM ({{cleaned_records raw_events}})),
{{inserted_rows fingerprint}}
SELECT * EXCLUDE (batch) FROM new_facts
