SELECT CAST(event_timestamp AS DATE) AS event_date, banner_sk, banner_name, banner_size, {{event_counts}},
       count(DISTINCT user_sk) AS users, clicks / nullif(impressions, 0) AS click_rate,
       {{finite_total seconds}} AS dwell_seconds, {{finite_total pixels}} AS scroll_pixels
FROM ({{distinct_facts}}) LEFT JOIN ({{least_banners}}) USING (banner_sk)
GROUP BY 1, 2, 3, 4
