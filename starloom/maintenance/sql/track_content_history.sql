WITH cleaned AS ({{cleaned_records raw_events}}),
instants AS (
    SELECT DISTINCT ON (url, event_timestamp) url, event_timestamp, sentiment, entities, category_l1, category_l2,
           category_l3, row(sentiment, entities, category_l1, category_l2, category_l3) AS state
    FROM ({{timed_rows cleaned}})
    WHERE url IS NOT NULL AND event_timestamp IS NOT NULL
    ORDER BY sentiment, entities, category_l1, category_l2, category_l3)
SELECT url, version, sentiment, entities, category_l1, category_l2, category_l3, valid_from, valid_to
FROM ({{member_periods url}})
