SELECT CAST(strftime(d, '%Y%m%d') AS BIGINT) AS time_sk, CAST(d AS DATE) AS date, year(d) AS year,
       quarter(d) AS quarter, month(d) AS month, monthname(d) AS month_name, day(d) AS day,
       dayofweek(d) + 1 AS day_of_week, dayname(d) AS day_name, dayofweek(d) IN (0, 6) AS is_weekend
FROM {{}}
