-- uses: sql_roi_rankings
SELECT position, segment AS age_group, avg_roi
FROM sql_roi_rankings
WHERE table_name = 'age_performance'
