WITH in_iso_form AS (
    SELECT *, trim(issue_date) || if(regexp_matches(issue_date, '(Z|[+-]\d\d:\d\d) *$'), '', 'Z') AS zoned
    FROM ({{timed_rows staging_raw_events}})
    WHERE malformed AND regexp_full_match(issue_date, ' *\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d[.\dZ:+-]* *')),
mended AS (
    SELECT * REPLACE (CAST(timezone('UTC', TRY_CAST(zoned AS TIMESTAMPTZ)) AS VARCHAR) AS issue_date) FROM in_iso_form),
delivered AS (
    SELECT *, 1 AS batch, false AS strict FROM staging_raw_events
    UNION ALL SELECT {{staging_columns}}, 2, false FROM mended WHERE issue_date IS NOT NULL),
{{inserted_rows fingerprint}}
SELECT * EXCLUDE (batch) FROM new_facts WHERE batch = 2
