-- uses: segment_figures
SELECT segment AS ad_category, campaigns, conversions, spend, revenue, avg_roi, avg_quality_score
FROM segment_figures
WHERE dimension = 'ad_category'
