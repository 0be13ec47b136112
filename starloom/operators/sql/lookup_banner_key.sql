SELECT id, staged.banner_name, staged.banner_size, banner_sk
FROM staging_raw_events AS staged
LEFT JOIN dim_banner AS stored
       ON staged.banner_name = stored.banner_name AND ifnull(staged.banner_size, '') = ifnull(stored.banner_size, '')
