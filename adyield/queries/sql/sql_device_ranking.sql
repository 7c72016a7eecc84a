-- uses: sql_roi_rankings
SELECT position, segment AS device_type, avg_roi
FROM sql_roi_rankings
WHERE table_name = 'device_performance'
