SELECT event_id, count(*) AS stored_rows, count(DISTINCT fact) AS versions,
       count(DISTINCT CAST(event_timestamp AS DATE)) AS event_days,
       min(event_timestamp) AS first_timestamp, max(event_timestamp) AS last_timestamp
FROM ({{utc_facts}}) AS fact
GROUP BY event_id
HAVING count(*) > 1
