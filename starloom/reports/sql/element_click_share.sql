SELECT *, clicks / sum(clicks) OVER (PARTITION BY banner_sk) AS share,
       CAST(rank() OVER (PARTITION BY banner_sk ORDER BY clicks DESC) AS INTEGER) AS click_rank
FROM (SELECT banner_sk, element_id, count(*) AS clicks, count(DISTINCT user_sk) AS users
      FROM ({{distinct_facts}})
      WHERE event_name = 'click' AND banner_sk IS NOT NULL
      GROUP BY ALL)
