-- uses: platform_performance
SELECT ad_platform, avg_roi, suggested_budget_allocation_pct FROM platform_performance
