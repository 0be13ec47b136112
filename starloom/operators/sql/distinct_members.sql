SELECT DISTINCT url, sentiment, entities, category_l1, category_l2, category_l3
FROM staging_raw_events
WHERE url IS NOT NULL
