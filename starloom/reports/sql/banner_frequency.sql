WITH viewers AS (
    SELECT banner_sk, user_sk, {{event_counts}}
    FROM ({{distinct_facts}})
    WHERE banner_sk IS NOT NULL AND user_sk IS NOT NULL
    GROUP BY ALL)
SELECT banner_sk, impressions AS frequency, count(*) AS users, count(*) FILTER (clicks > 0) AS clicking_users,
       CAST(sum(count(*)) OVER (PARTITION BY banner_sk ORDER BY impressions DESC) AS BIGINT) AS users_at_least
FROM viewers
WHERE impressions > 0
GROUP BY banner_sk, impressions
