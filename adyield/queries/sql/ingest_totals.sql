-- uses: priced_cents
SELECT count(*) AS row_count,
       coalesce(sum(impressions), 0)::BIGINT AS total_impressions,
       coalesce(sum(clicks), 0)::BIGINT AS total_clicks,
       coalesce(sum(conversion), 0)::BIGINT AS total_conversions,
       coalesce(sum(spend_cents), 0) / 100 AS total_spend,
       coalesce(sum(revenue_cents), 0) / 100 AS total_revenue
FROM priced_cents
