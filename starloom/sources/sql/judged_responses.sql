SELECT *,
       CASE WHEN http_status IS NULL OR http_status BETWEEN 400 AND 599 THEN 'fetch_error'
            WHEN document IS NULL THEN 'bad_payload'
            WHEN CAST(document AS VARCHAR) IN ('[]', '{}', 'null') THEN 'empty'
            WHEN list_distinct(json_type(document, '$[*]')) = ['OBJECT'] THEN 'ok'
            ELSE 'bad_payload' END AS outcome
FROM (SELECT *, json(CASE WHEN json_valid(body) THEN body END) AS document FROM feed_responses)
