-- uses: segment_figures
SELECT segment AS day_of_week, campaigns, clicks AS total_clicks, conversions AS total_conversions,
       spend AS total_spend, revenue AS total_revenue, avg_roi, avg_engagement,
       row_number() OVER (
           ORDER BY list_position(['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday',
                                   'Saturday', 'Sunday'], segment) NULLS LAST, segment
       )::INT AS position
FROM segment_figures
WHERE dimension = 'day_of_week'
