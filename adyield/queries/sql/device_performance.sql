-- uses: segment_figures
SELECT segment AS device_type, campaigns, clicks AS total_clicks, conversions AS total_conversions,
       spend AS total_spend, revenue AS total_revenue, avg_ctr, avg_conversion_rate, avg_roi
FROM segment_figures
WHERE dimension = 'device_type'
