-- uses: platform_performance
SELECT ad_platform, budget_recommendation, total_spend, total_revenue,
       total_spend * CASE budget_recommendation
           WHEN 'Increase Budget +30%' THEN 1.3 WHEN 'Increase Budget +15%' THEN 1.15
           WHEN 'Maintain Budget' THEN 1 ELSE 0.8 END AS recommended_spend,
       if(total_spend = 0, 0,
          recommended_spend * sum(total_spend) OVER () / sum(recommended_spend) OVER ())
           AS planned_spend,
       if(total_spend = 0, total_revenue, planned_spend * total_revenue / total_spend)
           AS projected_revenue
FROM platform_performance
