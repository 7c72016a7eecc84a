-- uses: export_records as ad_interactions, sql_platform_all
SELECT ad_platform, total_campaigns, avg_roi, total_profit, budget_recommendation,
       suggested_budget_allocation_pct
FROM sql_platform_all
