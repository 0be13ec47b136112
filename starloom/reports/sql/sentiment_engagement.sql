SELECT category_l1,
       CASE WHEN sentiment IS NULL OR NOT isfinite(sentiment) THEN 'unknown'
            WHEN sentiment < 0 THEN 'negative' WHEN sentiment > 0 THEN 'positive' ELSE 'neutral' END AS tone,
       {{event_counts}}, clicks / nullif(impressions, 0) AS click_rate,
       avg(unit_value) FILTER (unit_name = 'seconds' AND isfinite(unit_value)) AS mean_dwell_seconds
FROM ({{distinct_facts}}) JOIN ({{least_pages}}) USING (content_sk)
GROUP BY 1, 2
