SELECT *, events / sum(events) OVER (PARTITION BY country) AS country_share
FROM (SELECT country, city, {{event_counts}}, count(DISTINCT user_sk) AS users,
             clicks / nullif(impressions, 0) AS click_rate
      FROM ({{distinct_facts}}) LEFT JOIN ({{least_locations}}) USING (location_sk)
      GROUP BY country, city)
