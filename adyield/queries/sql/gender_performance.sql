-- uses: segment_figures
SELECT segment AS gender, campaigns, conversions, spend, revenue, avg_roi, avg_engagement
FROM segment_figures
WHERE dimension = 'gender'
