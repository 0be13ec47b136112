WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY location_sk ORDER BY event_timestamp
                             RANGE BETWEEN INTERVAL 60 SECOND PRECEDING AND CURRENT ROW) AS burst
    FROM ({{distinct_facts}})
    WHERE event_name = 'click' AND location_sk IS NOT NULL AND event_timestamp IS NOT NULL)
SELECT location_sk, ip_address, count(*) AS clicks, count(DISTINCT user_sk) AS users, max(burst) AS peak_clicks,
       first(event_timestamp ORDER BY burst DESC, event_timestamp) AS peak_at
FROM sized LEFT JOIN ({{least_locations}}) USING (location_sk)
GROUP BY ALL
HAVING max(burst) >= 10
