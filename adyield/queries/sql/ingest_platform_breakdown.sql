-- uses: priced_cents
SELECT ad_platform, sum(spend_cents) / 100 AS amount_spent,
       coalesce(sum(clicks), 0)::BIGINT AS clicks, sum(conversions)::BIGINT AS conversion
FROM priced_cents
WHERE ad_platform IS NOT NULL
GROUP BY ad_platform
