count(event_id) AS events, count(*) FILTER (event_name = 'impression') AS impressions,
count(*) FILTER (event_name = 'click') AS clicks
