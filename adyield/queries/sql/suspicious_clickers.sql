-- uses: priced_cents
WITH counted AS (
    SELECT * FROM priced_cents WHERE user_id IS NOT NULL AND impressions > 0 AND clicks >= 0
)
SELECT user_id, count(*) AS row_count, count(DISTINCT ad_id) AS ads,
       sum(c.impressions)::BIGINT AS impressions, sum(c.clicks)::BIGINT AS clicks,
       sum(c.clicks) / sum(c.impressions) AS click_rate, sum(spend_cents) / 100 AS spend
FROM counted c
GROUP BY user_id
HAVING sum(c.clicks) >= 100 AND max(conversions) <= 0
   AND sum(c.clicks) * (SELECT sum(impressions) FROM counted)
       >= 3 * sum(c.impressions) * (SELECT sum(clicks) FROM counted)
