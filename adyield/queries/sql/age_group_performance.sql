-- uses: segment_figures
SELECT segment AS age_group, campaigns, conversions, spend, revenue, avg_roi, avg_conversion_rate
FROM segment_figures
WHERE dimension = 'age_group'
