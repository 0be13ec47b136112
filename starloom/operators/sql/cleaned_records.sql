SELECT * REPLACE (
           {{as_long id}} AS id,
           {{as_double sentiment}} AS sentiment,
           CASE WHEN country_key IN ('usa', 'u.s.a.', 'united states of america') THEN 'United States'
                WHEN country_key IN ('uk', 'great britain', 'england') THEN 'United Kingdom'
                WHEN country_key = 'türkiye' THEN 'Turkey'
                WHEN country_key = 'deutschland' THEN 'Germany'
                WHEN country_key = 'españa' THEN 'Spain'
                WHEN country_key = 'brasil' THEN 'Brazil'
                WHEN country_key = 'the netherlands' THEN 'Netherlands'
                WHEN country_key = 'south korea' THEN 'South Korea'
                WHEN country_key = 'new zealand' THEN 'New Zealand'
                ELSE {{as_title_case country}} END AS country,
           CASE WHEN city_key IN ('newyork', 'nyc') THEN 'New York'
                WHEN city_key = 'stpetersburg' THEN 'Saint Petersburg'
                WHEN city_key = 'frankfurtammain' THEN 'Frankfurt'
                WHEN city_key IN ('sf', 'sanfran') THEN 'San Francisco'
                WHEN city_key IN ('la', 'losangeles') THEN 'Los Angeles'
                WHEN city_key = 'saopaulo' THEN 'São Paulo'
                ELSE {{as_title_case city}} END AS city),
       regexp_replace(banner_id, '_\p{Nd}+x\p{Nd}+(\n?)$', '\1') AS banner_name,
       nullif(regexp_extract(banner_id, '\p{Nd}+x\p{Nd}+'), '') AS banner_size,
       CASE event WHEN 'dwell' THEN 'seconds' WHEN 'scroll' THEN 'pixels' ELSE 'count' END AS unit_name,
       {{as_double amount}} AS unit_value,
       levels[1] AS category_l1, levels[2] AS category_l2, levels[3] AS category_l3
FROM (
    SELECT *, id AS raw_id, sentiment AS raw_sentiment, country AS raw_country, city AS raw_city,
           regexp_replace(lower(country), '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g') AS country_key,
           regexp_replace(lower(city), '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$| ', '', 'g') AS city_key,
           string_split(trim(category, '/'), '/') AS levels
    FROM {{}})
