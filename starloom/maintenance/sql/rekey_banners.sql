WITH holders AS (
    SELECT banner_sk, count(*) AS banners, if(banners = 1, min(name), NULL) AS banner_name,
           if(banners = 1, min(size), NULL) AS banner_size
    FROM (SELECT DISTINCT banner_sk, banner_name AS name, ifnull(banner_size, '') AS size FROM dim_banner)
    GROUP BY banner_sk)
SELECT event_id, banner_sk AS old_banner_sk,
       CASE WHEN banner_sk IS NULL THEN 'no_banner' WHEN banners IS NULL THEN 'orphan'
            WHEN banners > 1 THEN 'ambiguous' ELSE 'moved' END AS state,
       banner_name, banner_size, fingerprint(length(banner_name) || ':' || banner_name || banner_size) AS new_banner_sk
FROM fact_events LEFT JOIN holders USING (banner_sk)
