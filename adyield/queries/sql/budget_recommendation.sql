-- uses: platform_performance
SELECT ad_platform, avg_roi, budget_recommendation FROM platform_performance
