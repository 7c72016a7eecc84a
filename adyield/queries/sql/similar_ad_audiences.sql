WITH viewers AS (
    SELECT ad_id, user_id, count(*) OVER (PARTITION BY ad_id) AS users
    FROM ad_interactions
    WHERE ad_id IS NOT NULL AND user_id IS NOT NULL
    GROUP BY ad_id, user_id
    QUALIFY users >= 20
)
SELECT a.ad_id AS ad_a, b.ad_id AS ad_b, a.users AS users_a, b.users AS users_b,
       count(*) AS shared_users, count(*) / (a.users + b.users - count(*)) AS overlap
FROM viewers a JOIN viewers b ON a.user_id = b.user_id AND a.ad_id < b.ad_id
GROUP BY a.ad_id, b.ad_id, a.users, b.users
HAVING overlap >= 0.5
