WITH newest AS (
    SELECT DISTINCT ON (url) url, sentiment, entities, category_l1, category_l2, category_l3
    FROM staging_raw_events
    WHERE url IS NOT NULL
    ORDER BY id DESC NULLS LAST, sentiment, entities, category_l1, category_l2, category_l3),
stored AS (SELECT url, min(content_sk) AS least_key, count(*) AS copies FROM dim_content GROUP BY url),
identical AS (FROM newest INTERSECT SELECT * EXCLUDE (content_sk) FROM dim_content)
SELECT coalesce(least_key, fingerprint(url)) AS content_sk, newest.*,
       CASE WHEN copies IS NULL THEN 'inserted'
            WHEN copies = 1 AND url IN (SELECT url FROM identical) THEN 'unchanged'
            ELSE 'updated' END AS action
FROM newest LEFT JOIN stored USING (url)
UNION ALL SELECT *, 'unchanged' FROM dim_content ANTI JOIN newest USING (url)
