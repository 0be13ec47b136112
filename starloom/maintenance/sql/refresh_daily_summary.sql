{{staged_load}},
loaded AS ({{utc_facts}} UNION SELECT * EXCLUDE (batch) FROM new_facts),
summary AS (
    SELECT CAST(event_timestamp AS DATE) AS event_date, event_name, unit_name, count(*) AS events,
           count(DISTINCT user_sk) AS users, coalesce(sum(unit_value) FILTER (isfinite(unit_value)), 0) AS total_value
    FROM loaded GROUP BY ALL)
SELECT *, EXISTS (FROM new_facts WHERE CAST(event_timestamp AS DATE) IS NOT DISTINCT FROM event_date) AS refreshed
FROM summary
