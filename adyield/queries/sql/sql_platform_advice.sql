-- uses: sql_platform_all
SELECT ad_platform, avg_roi, budget_recommendation FROM sql_platform_all
