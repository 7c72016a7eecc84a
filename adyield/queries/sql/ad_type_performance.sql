-- uses: segment_figures
SELECT segment AS ad_type, campaigns, clicks AS total_clicks, conversions AS total_conversions,
       avg_ctr, avg_conversion_rate, avg_roi
FROM segment_figures
WHERE dimension = 'ad_type'
