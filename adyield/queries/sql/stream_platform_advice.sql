-- uses: platform_performance
SELECT ad_platform, total_campaigns, total_conversions, total_spend, total_revenue, avg_roi,
       budget_recommendation, suggested_budget_allocation_pct
FROM platform_performance
