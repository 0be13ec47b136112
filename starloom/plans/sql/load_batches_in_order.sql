WITH delivered AS (SELECT *, batch_id AS batch, false AS strict FROM ({{cleaned_records raw_events}})),
{{inserted_rows fingerprint}}
SELECT batch AS batch_id, * EXCLUDE (batch) FROM new_facts
