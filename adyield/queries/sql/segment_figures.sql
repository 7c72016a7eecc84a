-- uses: segment_rows
SELECT dimension, segment,
       count(user_id) AS campaigns,
       sum(impressions)::BIGINT AS impressions,
       sum(clicks)::BIGINT AS clicks,
       sum(conversions)::BIGINT AS conversions,
       sum(spend_cents) / 100 AS spend,
       sum(revenue_cents) / 100 AS revenue,
       sum(profit_cents) / 100 AS profit,
       round_even(avg(round(ctr * 100)), 0) / 100 + 0 AS avg_ctr,
       round_even(avg(round(conversion_rate * 100)), 0) / 100 + 0 AS avg_conversion_rate,
       round_even(avg(round(cost_per_click * 100)), 0) / 100 + 0 AS avg_cpc,
       round_even(avg(round(cost_per_conversion * 100)), 0) / 100 + 0 AS avg_cpa,
       round_even(avg(round(roi_percentage * 100)), 0) / 100 + 0 AS avg_roi,
       round_even(avg(round(roas * 100)), 0) / 100 + 0 AS avg_roas,
       round_even(sum(round_even(engagement_score * 1000000, 0))
                  / (count(engagement_score) * 10000), 0) / 100 + 0 AS avg_engagement,
       round_even(avg(round(quality_score * 100)), 0) / 100 + 0 AS avg_quality_score
FROM segment_rows
WHERE segment IS NOT NULL
GROUP BY dimension, segment
