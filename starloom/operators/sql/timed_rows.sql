SELECT *, issue_date IS NOT NULL AND event_timestamp IS NULL AS malformed,
       CAST(strftime(event_timestamp, '%Y%m%d') AS BIGINT) AS date_key,
       CASE WHEN year(event_timestamp) BETWEEN 2020 AND 2030 THEN date_key END AS time_sk
FROM (SELECT *, {{as_event_time issue_date}} AS event_timestamp FROM {{}})
