SELECT response_id, item ->> 'id' AS id, item ->> 'url' AS url, item ->> 'element_id' AS element_id,
       item ->> 'event' AS event, item ->> 'amount' AS amount, item ->> 'sentiment' AS sentiment,
       item ->> 'user_guid' AS user_guid, item ->> 'entities' AS entities, item ->> 'ip' AS ip,
       item ->> 'country' AS country, item ->> 'city' AS city, item ->> 'issue_date' AS issue_date,
       item ->> 'banner_id' AS banner_id, item ->> 'category' AS category
FROM ({{response_objects}})
