SELECT date_trunc('hour', event_timestamp) AS hour_start, banner_sk, {{event_counts}},
       {{finite_total seconds}} AS dwell_seconds
FROM ({{distinct_facts}})
WHERE event_timestamp IS NOT NULL
GROUP BY 1, 2
