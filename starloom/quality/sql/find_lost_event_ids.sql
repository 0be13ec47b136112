SELECT CAST(id + 1 AS BIGINT) AS gap_start, CAST(following - 1 AS BIGINT) AS gap_end
FROM (SELECT CAST(id AS HUGEINT) AS id, lead(id) OVER (ORDER BY id) AS following
      FROM (SELECT event_id AS id FROM fact_events UNION SELECT id FROM staging_raw_events))
WHERE following > id + 1
