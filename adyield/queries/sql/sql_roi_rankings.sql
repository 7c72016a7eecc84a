-- uses: segment_figures
SELECT CASE dimension WHEN 'device_type' THEN 'device_performance'
           WHEN 'day_of_week' THEN 'day_performance' ELSE 'age_performance' END AS table_name,
       row_number() OVER (PARTITION BY dimension ORDER BY f.avg_roi DESC NULLS LAST, segment)::INT
           AS position,
       segment, f.avg_roi::DECIMAL(10, 2) AS avg_roi,
       CASE WHEN dimension = 'day_of_week' THEN conversions END AS total_conversions
FROM segment_figures f
WHERE dimension IN ('device_type', 'day_of_week', 'age_group')
