SELECT response_id, outcome, CAST(if(outcome = 'ok', json_array_length(document), 0) AS BIGINT) AS records
FROM ({{judged_responses}})
