SELECT year, month, day_of_week, is_weekend, count(DISTINCT date) AS calendar_days, {{event_counts}},
       events / calendar_days AS events_per_day, clicks / nullif(impressions, 0) AS click_rate
FROM ({{calendar_days}}) LEFT JOIN ({{distinct_facts}}) USING (time_sk)
GROUP BY year, month, day_of_week, is_weekend
QUALIFY sum(count(event_id)) OVER (PARTITION BY year, month) > 0
