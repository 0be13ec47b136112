WITH delivered AS (SELECT *, batch_id AS batch, false AS strict FROM ({{cleaned_records raw_events}})),
{{inserted_rows length}}
SELECT CAST(event_timestamp AS DATE) AS event_date, count(DISTINCT origin) AS writes, writes > 1 AS compacted,
       count(*) AS fact_rows, count(DISTINCT event_id) AS events
FROM (SELECT 'stored' AS origin, event_id, event_timestamp FROM ({{utc_facts}})
      UNION ALL SELECT CAST(batch AS VARCHAR), event_id, event_timestamp FROM new_facts)
GROUP BY event_date
