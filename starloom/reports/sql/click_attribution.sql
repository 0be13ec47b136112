SELECT DISTINCT ON (click_id, click_timestamp, user_sk, banner_sk)
       *, (epoch_us(click_timestamp) - epoch_us(impression_timestamp)) / 1e6 AS seconds_to_click
FROM ({{clicks_with_impressions}})
ORDER BY impression_timestamp DESC, impression_id DESC
