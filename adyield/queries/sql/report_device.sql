-- uses: device_performance
SELECT device_type, avg_roi, avg_conversion_rate FROM device_performance
