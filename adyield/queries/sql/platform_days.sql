-- uses: silver_cents
SELECT event_time::DATE AS event_date, ad_platform, count(*) AS row_count,
       sum(conversions)::BIGINT AS conversions, sum(spend_cents) AS spend_cents,
       sum(revenue_cents) AS revenue_cents
FROM silver_cents
WHERE ad_platform IS NOT NULL AND event_time IS NOT NULL
GROUP BY event_date, ad_platform
