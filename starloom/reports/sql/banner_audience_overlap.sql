WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY banner_name) AS size
    FROM (SELECT DISTINCT banner_name, user_sk FROM fact_events JOIN dim_banner USING (banner_sk) WHERE user_sk IS NOT NULL))
SELECT a.banner_name AS name_a, b.banner_name AS name_b, a.size AS users_a, b.size AS users_b,
       count(*) AS shared_users, count(*) / (a.size + b.size - count(*)) AS jaccard
FROM audiences a JOIN audiences b ON a.user_sk = b.user_sk AND a.banner_name < b.banner_name
GROUP BY 1, 2, 3, 4
