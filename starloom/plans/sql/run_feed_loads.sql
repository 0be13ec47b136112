WITH runs AS (
    SELECT *, row_number() OVER (ORDER BY fetched_at, response_id) AS batch
    FROM ({{ingest_http_feed}}) JOIN feed_responses USING (response_id)),
served AS (SELECT items.*, batch FROM ({{ingest_json_batches}}) AS items JOIN runs USING (response_id)),
delivered AS (SELECT *, true AS strict FROM ({{cleaned_records served}})),
{{inserted_rows length}}
SELECT response_id,
       CASE WHEN outcome <> 'ok' THEN outcome WHEN batch IN (FROM refused) THEN 'transform_error' ELSE 'loaded' END AS status,
       records AS fetched,
       (SELECT count(*) FROM new_users WHERE batch = runs.batch) AS new_users,
       (SELECT count(*) FROM new_locations WHERE batch = runs.batch) AS new_locations,
       (SELECT count(*) FROM new_banners WHERE batch = runs.batch) AS new_banners,
       (SELECT count(*) FROM new_contents WHERE batch = runs.batch) AS new_contents,
       (SELECT count(*) FROM new_facts WHERE batch = runs.batch) AS new_facts
FROM runs
