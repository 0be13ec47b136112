id, url, element_id, event, sentiment, user_guid, entities, ip, country, city, issue_date,
banner_name, banner_size, unit_name, unit_value, category_l1, category_l2, category_l3
