-- uses: day_of_week_performance
SELECT day_of_week, avg_roi, total_conversions
FROM day_of_week_performance
WHERE avg_roi IS NOT NULL
ORDER BY avg_roi DESC, position
LIMIT 1
