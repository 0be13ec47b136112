WITH saw AS (
    SELECT user_sk, banner_sk, min(event_timestamp) AS since
    FROM fact_events
    WHERE event_name = 'impression' AND user_sk IS NOT NULL AND banner_sk IS NOT NULL AND event_timestamp IS NOT NULL
    GROUP BY ALL),
engaged AS (
    SELECT user_sk, banner_sk, min(event_timestamp) AS since
    FROM fact_events JOIN saw USING (user_sk, banner_sk)
    WHERE event_name IN ('hover', 'scroll', 'dwell') AND event_timestamp >= saw.since
    GROUP BY ALL),
clicked AS (
    SELECT DISTINCT user_sk, banner_sk
    FROM fact_events JOIN engaged USING (user_sk, banner_sk)
    WHERE event_name = 'click' AND event_timestamp >= since)
SELECT banner_sk, count(*) AS saw_users, count(engaged.user_sk) AS engaged_users,
       count(clicked.user_sk) AS clicked_users, clicked_users / saw_users AS completion_rate
FROM saw LEFT JOIN engaged USING (user_sk, banner_sk) LEFT JOIN clicked USING (user_sk, banner_sk)
GROUP BY banner_sk
