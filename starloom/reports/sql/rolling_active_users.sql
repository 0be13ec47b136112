WITH active AS (SELECT *, min(day) OVER (PARTITION BY user_sk) AS first_day FROM ({{user_days}}))
SELECT event_date, count(DISTINCT user_sk) FILTER (first_day = event_date) AS new_users,
       count(DISTINCT user_sk) FILTER (day = event_date) AS daily_users,
       count(DISTINCT user_sk) FILTER (day > event_date - 7) AS users_7d, count(DISTINCT user_sk) AS users_28d
FROM (SELECT DISTINCT day AS event_date FROM active) JOIN active ON day BETWEEN event_date - 27 AND event_date
GROUP BY event_date
