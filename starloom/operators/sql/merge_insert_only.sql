SELECT * FROM ({{distinct_members}}) WHERE url NOT IN (SELECT url FROM dim_content)
