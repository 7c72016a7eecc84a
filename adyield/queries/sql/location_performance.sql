-- uses: segment_figures
SELECT segment AS location, campaigns, conversions, spend, revenue, avg_roi
FROM segment_figures
WHERE dimension = 'location'
