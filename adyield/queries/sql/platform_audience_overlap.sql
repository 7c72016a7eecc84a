-- uses: clean_rows
WITH audiences AS (
    SELECT ad_platform, list(DISTINCT user_id) AS users
    FROM clean_rows
    WHERE user_id IS NOT NULL AND ad_platform IS NOT NULL
    GROUP BY ad_platform
)
SELECT a.ad_platform AS platform_a, b.ad_platform AS platform_b, len(a.users) AS users_a,
       len(b.users) AS users_b, len(list_intersect(a.users, b.users)) AS shared_users,
       shared_users / (users_a + users_b - shared_users) AS overlap
FROM audiences a JOIN audiences b ON a.ad_platform < b.ad_platform
