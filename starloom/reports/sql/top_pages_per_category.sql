SELECT category_l1,
       CAST(row_number() OVER (PARTITION BY category_l1 ORDER BY clicks DESC, events DESC, content_sk) AS INTEGER) AS place,
       content_sk, url, clicks, events
FROM (SELECT content_sk, {{event_counts}} FROM ({{distinct_facts}}) GROUP BY content_sk)
JOIN ({{least_pages}}) USING (content_sk)
QUALIFY place <= 10
