-- uses: platform_performance
SELECT ad_platform, total_campaigns, total_impressions, total_clicks, total_conversions,
       total_spend::DECIMAL(18, 2) AS total_spend,
       total_revenue::DECIMAL(18, 2) AS total_revenue,
       avg_ctr::DECIMAL(10, 2) AS avg_ctr,
       avg_conversion_rate::DECIMAL(10, 2) AS avg_conversion_rate,
       avg_cpc::DECIMAL(10, 2) AS avg_cpc,
       avg_cpa::DECIMAL(10, 2) AS avg_cpa,
       avg_roi::DECIMAL(10, 2) AS avg_roi,
       avg_roas::DECIMAL(10, 2) AS avg_roas,
       total_profit::DECIMAL(18, 2) AS total_profit,
       avg_engagement::DECIMAL(10, 4) AS avg_engagement,
       avg_quality_score::DECIMAL(10, 2) AS avg_quality_score,
       budget_recommendation,
       suggested_budget_allocation_pct::DECIMAL(5, 1) AS suggested_budget_allocation_pct
FROM platform_performance
