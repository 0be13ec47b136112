SELECT DISTINCT c.event_id AS click_id, c.event_timestamp AS click_timestamp, c.user_sk, c.banner_sk,
       i.event_id AS impression_id, i.event_timestamp AS impression_timestamp
FROM ({{utc_facts}} WHERE event_name = 'click') AS c
LEFT JOIN ({{utc_facts}} WHERE event_name = 'impression') AS i
       ON c.user_sk = i.user_sk AND c.banner_sk = i.banner_sk
      AND i.event_timestamp BETWEEN c.event_timestamp - INTERVAL 30 MINUTE AND c.event_timestamp
