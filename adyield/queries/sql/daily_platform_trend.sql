-- uses: platform_days
SELECT d.ad_platform, d.event_date, d.conversions, d.spend_cents / 100 AS spend,
       d.revenue_cents / 100 AS revenue,
       sum(e.spend_cents) FILTER (d.event_date - e.event_date < 7) / 100 AS spend_7d,
       sum(e.revenue_cents) FILTER (d.event_date - e.event_date < 7) / 100 AS revenue_7d,
       (revenue_7d - spend_7d) / nullif(spend_7d, 0) * 100 AS roi_7d,
       (d.spend_cents - sum(e.spend_cents) FILTER (d.event_date - e.event_date = 7)) / 100
           AS spend_change
FROM platform_days d
JOIN platform_days e ON e.ad_platform = d.ad_platform AND d.event_date - e.event_date BETWEEN 0 AND 7
GROUP BY d.ad_platform, d.event_date, d.conversions, d.spend_cents, d.revenue_cents
