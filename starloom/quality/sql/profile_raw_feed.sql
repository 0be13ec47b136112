SELECT batch_id, field, count(*) AS records, count(*) - count(value) AS null_values,
       count(*) FILTER (value = '') AS empty_values, count(DISTINCT value) AS distinct_values,
       max(length(value)) AS max_length,
       count(value) FILTER (CASE WHEN field = 'id' THEN {{as_long value}} IS NULL
                                 WHEN field IN ('amount', 'sentiment') THEN {{as_double value}} IS NULL
                                 WHEN field = 'issue_date' THEN {{as_event_time value}} IS NULL END) AS unreadable_values
FROM raw_events UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (batch_id, fetched_at))))
GROUP BY ALL
