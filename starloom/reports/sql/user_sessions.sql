WITH paused AS (
    SELECT *, event_timestamp - lag(event_timestamp) OVER (PARTITION BY user_sk ORDER BY event_timestamp) AS pause
    FROM ({{distinct_facts}})
    WHERE user_sk IS NOT NULL AND event_timestamp IS NOT NULL),
numbered AS (
    SELECT *, 1 + count(*) FILTER (pause > INTERVAL 30 MINUTE) OVER (PARTITION BY user_sk ORDER BY event_timestamp) AS session_no
    FROM paused)
SELECT user_sk, session_no, min(event_timestamp) AS session_start, max(event_timestamp) AS session_end,
       count(*) AS events, count(*) FILTER (event_name = 'click') AS clicks, count(DISTINCT content_sk) AS pages,
       {{finite_total seconds}} AS dwell_seconds
FROM numbered
GROUP BY user_sk, session_no
