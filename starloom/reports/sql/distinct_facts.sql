SELECT DISTINCT * FROM ({{utc_facts}})
