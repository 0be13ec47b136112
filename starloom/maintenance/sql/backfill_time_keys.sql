WITH dated AS (SELECT CAST(event_timestamp AS DATE) AS date, time_sk AS old_key FROM ({{utc_facts}})),
all_days AS (
    SELECT date AS d FROM ({{calendar_days}})
    UNION SELECT unnest(generate_series(month, last_day(month), INTERVAL 1 DAY))
          FROM (SELECT DISTINCT date_trunc('month', date) AS month FROM dated))
SELECT *, (SELECT count(*) FROM dated WHERE dated.date = days.date AND old_key IS NULL) AS backfilled_rows
FROM ({{described_days all_days}}) AS days
