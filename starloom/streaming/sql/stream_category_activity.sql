SELECT time_bucket(INTERVAL 15 MINUTE, event_timestamp) - to_minutes(back) AS window_start, category_l1,
       count(*) AS fact_rows, count(*) FILTER (event_name = 'click') AS clicks
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM ({{utc_facts}}))
LEFT JOIN ({{least_pages}}) USING (content_sk)
WHERE event_timestamp IS NOT NULL
GROUP BY 1, 2
