WITH records AS ({{ingest_json_batches}}),
delivered AS (SELECT *, 1 AS batch, false AS strict FROM ({{cleaned_records records}})),
dim_user AS (FROM main.dim_user WHERE false),
dim_location AS (FROM main.dim_location WHERE false),
dim_banner AS (FROM main.dim_banner WHERE false),
dim_content AS (FROM main.dim_content WHERE false),
fact_events AS (FROM main.fact_events WHERE false),
{{inserted_rows fingerprint}}
SELECT * EXCLUDE (batch) FROM new_facts
