SELECT batch_id, event_date, count(*) AS records, count(*) / sum(count(*)) OVER (PARTITION BY batch_id) AS share,
       avg(lag) / 1e6 AS mean_lag_seconds, max(lag) / 1e6 AS max_lag_seconds
FROM (SELECT batch_id, CAST(event_timestamp AS DATE) AS event_date, epoch_us(fetched_at) - epoch_us(event_timestamp) AS lag
      FROM ({{timed_rows raw_events}}))
GROUP BY batch_id, event_date
