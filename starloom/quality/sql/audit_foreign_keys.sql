WITH held AS (
    SELECT 'time_sk' AS name, time_sk AS key FROM ({{calendar_days}})
    UNION SELECT 'user_sk', user_sk FROM dim_user
    UNION SELECT 'content_sk', content_sk FROM dim_content
    UNION SELECT 'banner_sk', banner_sk FROM dim_banner
    UNION SELECT 'location_sk', location_sk FROM dim_location),
used AS (
    SELECT name, key
    FROM fact_events UNPIVOT INCLUDE NULLS (key FOR name IN (time_sk, user_sk, content_sk, banner_sk, location_sk))),
orphans AS (FROM used ANTI JOIN held USING (name, key) WHERE key IS NOT NULL)
SELECT foreign_key,
       (SELECT count(*) FROM used WHERE name = foreign_key AND key IS NULL) AS null_rows,
       (SELECT count(*) FROM used JOIN held USING (name, key) WHERE name = foreign_key) AS resolved_rows,
       (SELECT count(*) FROM orphans WHERE name = foreign_key) AS orphan_rows,
       (SELECT count(DISTINCT key) FROM orphans WHERE name = foreign_key) AS orphan_keys,
       (SELECT count(*) FROM held ANTI JOIN used USING (name, key) WHERE name = foreign_key) AS unused_keys
FROM (SELECT unnest(['time_sk', 'user_sk', 'content_sk', 'banner_sk', 'location_sk']) AS foreign_key)
