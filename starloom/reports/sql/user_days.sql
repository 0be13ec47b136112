SELECT DISTINCT user_sk, CAST(event_timestamp AS DATE) AS day
FROM ({{utc_facts}})
WHERE user_sk IS NOT NULL AND year(event_timestamp) BETWEEN 2020 AND 2030
