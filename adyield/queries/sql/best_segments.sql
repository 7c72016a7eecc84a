-- uses: best_platform, best_demographics, best_day
SELECT dimension, segment, avg_roi, conversions, budget_recommendation
FROM (
    SELECT 'ad_platform' AS dimension, ad_platform AS segment, budget_recommendation FROM best_platform
    UNION ALL SELECT dimension, segment, NULL FROM best_demographics
    UNION ALL SELECT 'day_of_week', day_of_week, NULL FROM best_day
)
JOIN segment_figures USING (dimension, segment)
