WITH objects AS (
    SELECT *, ['id', 'url', 'element_id', 'event', 'amount', 'sentiment', 'user_guid', 'entities', 'ip', 'country',
               'city', 'issue_date', 'banner_id', 'category'] AS expected
    FROM ({{response_objects}})),
fields AS (SELECT *, unnest(list_distinct(json_keys(item) || expected)) AS field FROM objects)
SELECT CAST(timezone('UTC', fetched_at) AS DATE) AS fetch_date, field,
       CASE WHEN json_type(item, field) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN json_type(item, field) = 'VARCHAR' THEN 'string'
            ELSE coalesce(lower(json_type(item, field)), 'absent') END AS json_type,
       list_contains(expected, field) AS declared, count(*) AS records, count(DISTINCT response_id) AS responses
FROM fields
GROUP BY ALL
