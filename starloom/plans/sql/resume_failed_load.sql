WITH delivered AS (SELECT *, 1 AS batch, false AS strict FROM staging_raw_events),
{{inserted_rows length}},
steps AS (
    SELECT *, table_name = 'fact_events' AND EXISTS (FROM timed WHERE malformed AND id IS NOT NULL) AS fails FROM sizes)
SELECT 1 AS attempt, table_name, if(fails, 'failed', 'ok') AS status, if(fails, 0, added) AS inserted,
       stored + inserted AS total_rows
FROM steps
UNION ALL SELECT 2, table_name, 'ok', if(fails, added, 0), stored + added FROM steps
