WITH runs AS (FROM ({{run_feed_loads}}) JOIN ({{judged_responses}}) USING (response_id)),
objects AS (
    SELECT response_id, status, unnest(items) AS item, generate_subscripts(items, 1) AS place
    FROM (SELECT *, json_extract(document, '$[*]') AS items FROM runs WHERE outcome = 'ok')),
texts AS (SELECT *, item ->> 'id' AS raw_id, item ->> 'issue_date' AS issue_date FROM objects),
served AS (SELECT *, {{as_long raw_id}} AS id FROM ({{timed_rows texts}})),
lost AS (
    SELECT response_id, id
    FROM served ANTI JOIN fact_events ON id = event_id ANTI JOIN (FROM served WHERE status = 'loaded') USING (id))
SELECT response_id, fetched_at, http_status, status,
       CASE WHEN status = 'transform_error' THEN 'bad_timestamp'
            WHEN http_status IS NULL THEN 'timeout'
            WHEN status = 'fetch_error' THEN if(http_status < 500, 'client_error', 'server_error')
            WHEN body IS NULL OR regexp_full_match(body, '[ \t\n\r]*') THEN 'no_body'
            ELSE if(document IS NULL, 'invalid_json', 'wrong_shape') END AS cause,
       (SELECT arg_min(issue_date, place) FROM served
        WHERE served.response_id = runs.response_id AND malformed AND id IS NOT NULL) AS bad_value,
       CASE WHEN status = 'transform_error'
            THEN (SELECT count(DISTINCT id) FROM lost WHERE lost.response_id = runs.response_id) END AS lost_events
FROM runs
WHERE status NOT IN ('loaded', 'empty')
