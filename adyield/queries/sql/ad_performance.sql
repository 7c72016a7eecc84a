-- uses: silver_cents
SELECT ad_id, count(user_id) AS campaigns, sum(conversions)::BIGINT AS conversions,
       sum(spend_cents) / 100 AS spend, sum(revenue_cents) / 100 AS revenue,
       round_even(sum(roi_cents) / count(roi_cents), 0) / 100 + 0 AS avg_roi,
       (revenue - spend) / nullif(spend, 0) * 100 AS pooled_roi,
       CASE WHEN avg_roi > 200 THEN 'Increase Budget +30%'
            WHEN avg_roi > 100 THEN 'Increase Budget +15%'
            WHEN avg_roi > 50 THEN 'Maintain Budget' ELSE 'Reduce Budget -20%'
       END AS budget_recommendation,
       coalesce(avg_roi > 0 AND revenue < spend, false) AS hidden_loss
FROM silver_cents
WHERE ad_id IS NOT NULL
GROUP BY ad_id
