-- uses: segment_figures
SELECT table_name, count(segment) AS row_count
FROM (
    VALUES ('platform_performance', 'ad_platform'), ('age_group_performance', 'age_group'),
           ('gender_performance', 'gender'), ('location_performance', 'location'),
           ('device_performance', 'device_type'), ('day_of_week_performance', 'day_of_week'),
           ('category_performance', 'ad_category'), ('ad_type_performance', 'ad_type')
) AS tables (table_name, dimension)
LEFT JOIN segment_figures USING (dimension)
GROUP BY table_name
UNION ALL SELECT 'executive_summary', 11
