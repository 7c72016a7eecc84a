-- uses: priced_cents
SELECT date_trunc('hour', event_time) AS hour_start, ad_platform, count(*) AS row_count,
       coalesce(sum(clicks), 0)::BIGINT AS clicks, sum(conversions)::BIGINT AS conversions,
       sum(spend_cents) / 100 AS spend, sum(revenue_cents) / 100 AS revenue
FROM priced_cents
WHERE ad_platform IS NOT NULL AND received_at <= event_time + INTERVAL 24 HOUR
GROUP BY hour_start, ad_platform
