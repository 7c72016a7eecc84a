-- uses: platform_performance
SELECT ad_platform, avg_roi, budget_recommendation
FROM platform_performance
WHERE avg_roi IS NOT NULL
ORDER BY avg_roi DESC, ad_platform
LIMIT 1
