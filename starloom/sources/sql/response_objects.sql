SELECT response_id, fetched_at, unnest(json_extract(document, '$[*]')) AS item
FROM ({{judged_responses}})
WHERE outcome = 'ok'
