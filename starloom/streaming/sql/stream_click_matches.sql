SELECT user_sk, banner_sk, click_id, click_timestamp, impression_id, impression_timestamp
FROM ({{clicks_with_impressions}})
WHERE impression_id IS NOT NULL
