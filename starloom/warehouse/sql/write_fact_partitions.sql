SELECT CAST(event_timestamp AS DATE) AS event_date, count(*) AS fact_rows, count(DISTINCT event_id) AS events,
       min(event_timestamp) AS first_timestamp, max(event_timestamp) AS last_timestamp,
       min(user_sk) AS min_user_sk, max(user_sk) AS max_user_sk
FROM ({{utc_facts}})
GROUP BY ALL
