WITH mentions AS (
    SELECT DISTINCT content_sk, lower(replace(trim(item, ' '), 'İ', 'i' || chr(775))) AS entity
    FROM (SELECT content_sk, unnest(string_split(entities, ',')) AS item FROM dim_content))
SELECT entity, count(DISTINCT content_sk) AS pages, count(event_id) AS events,
       count(*) FILTER (event_name = 'click') AS clicks, count(DISTINCT user_sk) AS users
FROM mentions LEFT JOIN ({{distinct_facts}}) USING (content_sk)
WHERE entity <> ''
GROUP BY entity
