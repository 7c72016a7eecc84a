-- uses: segment_figures
SELECT segment AS ad_platform, campaigns AS total_campaigns, impressions AS total_impressions,
       clicks AS total_clicks, conversions AS total_conversions, spend AS total_spend,
       revenue AS total_revenue, avg_ctr, avg_conversion_rate, avg_cpc, avg_cpa, avg_roi, avg_roas,
       profit AS total_profit, avg_engagement, avg_quality_score,
       CASE WHEN avg_roi > 200 THEN 'Increase Budget +30%'
            WHEN avg_roi > 100 THEN 'Increase Budget +15%'
            WHEN avg_roi > 50 THEN 'Maintain Budget' ELSE 'Reduce Budget -20%'
       END AS budget_recommendation,
       round_even(round(avg_roi * 100) * 1000 / nullif(sum(round(avg_roi * 100)) OVER (), 0), 0)
           / 10 + 0 AS suggested_budget_allocation_pct
FROM segment_figures
WHERE dimension = 'ad_platform'
