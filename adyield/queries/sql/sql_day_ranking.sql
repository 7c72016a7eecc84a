-- uses: sql_roi_rankings
SELECT position, segment AS day_of_week, total_conversions, avg_roi
FROM sql_roi_rankings
WHERE table_name = 'day_performance'
