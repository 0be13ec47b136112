WITH weeks AS (SELECT DISTINCT user_sk, day - CAST(dayofweek(day) AS INTEGER) AS week FROM ({{user_days}})),
cohorts AS (
    SELECT user_sk, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_users
    FROM weeks GROUP BY user_sk)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_since, cohort_users,
       count(*) AS active_users, count(*) / cohort_users AS retention
FROM weeks JOIN cohorts USING (user_sk)
GROUP BY 1, 2, 3
