WITH facts AS (SELECT *, coalesce(event_timestamp >= TIMESTAMP '2025-06-01', true) AS stays FROM ({{utc_facts}})),
judged AS (
    SELECT 'fact_events' AS table_name, event_id AS key_value, stays FROM facts
    UNION ALL
    SELECT 'dim_user', user_sk, EXISTS (FROM facts WHERE stays AND facts.user_sk = dim_user.user_sk) FROM dim_user
    UNION ALL
    SELECT 'dim_location', location_sk, EXISTS (FROM facts WHERE stays AND facts.location_sk = dim_location.location_sk)
    FROM dim_location)
SELECT table_name, key_value, count(*) FILTER (NOT stays) AS removed_rows, count(*) FILTER (stays) AS kept_rows
FROM judged
GROUP BY ALL
