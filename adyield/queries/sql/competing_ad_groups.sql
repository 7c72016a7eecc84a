-- uses: similar_ad_audiences
WITH RECURSIVE links AS (
    SELECT ad_a AS ad_id, users_a AS users, ad_b AS other FROM similar_ad_audiences
    UNION ALL SELECT ad_b, users_b, ad_a FROM similar_ad_audiences
), reached AS (
    SELECT ad_id, ad_id AS target FROM links
    UNION SELECT reached.ad_id, other FROM reached JOIN links ON links.ad_id = target
)
SELECT ad_id, users, links, group_id, group_size
FROM (SELECT ad_id, users, count(*) AS links FROM links GROUP BY ad_id, users)
JOIN (SELECT ad_id, min(target) AS group_id, count(*) AS group_size FROM reached GROUP BY ad_id)
    USING (ad_id)
