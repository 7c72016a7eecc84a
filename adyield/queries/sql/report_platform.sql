-- uses: platform_performance
SELECT ad_platform, avg_roi, total_profit, budget_recommendation, suggested_budget_allocation_pct
FROM platform_performance
