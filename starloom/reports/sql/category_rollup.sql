SELECT CAST(3 - grouping(category_l1) - grouping(category_l2) - grouping(category_l3) AS INTEGER) AS depth,
       category_l1, category_l2, category_l3, count(*) AS events, count(*) FILTER (event_name = 'click') AS clicks,
       count(DISTINCT user_sk) AS users, count(DISTINCT content_sk) AS pages
FROM ({{distinct_facts}}) LEFT JOIN ({{least_pages}}) USING (content_sk)
GROUP BY ROLLUP (category_l1, category_l2, category_l3)
HAVING count(*) > 0
