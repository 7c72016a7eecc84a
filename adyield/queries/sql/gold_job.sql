-- uses: platform_performance, age_group_performance, gender_performance
-- uses: location_performance, device_performance, day_of_week_performance
-- uses: category_performance, ad_type_performance, executive_summary
WITH tables AS (
    SELECT 'platform_performance' AS table_name, ad_platform AS segment, to_json(t) AS cells
    FROM platform_performance t
    UNION ALL SELECT 'age_group_performance', age_group, to_json(t) FROM age_group_performance t
    UNION ALL SELECT 'gender_performance', gender, to_json(t) FROM gender_performance t
    UNION ALL SELECT 'location_performance', location, to_json(t) FROM location_performance t
    UNION ALL SELECT 'device_performance', device_type, to_json(t) FROM device_performance t
    UNION ALL SELECT 'day_of_week_performance', day_of_week, to_json(t) FROM day_of_week_performance t
    UNION ALL SELECT 'category_performance', ad_category, to_json(t) FROM category_performance t
    UNION ALL SELECT 'ad_type_performance', ad_type, to_json(t) FROM ad_type_performance t
    UNION ALL SELECT 'executive_summary', metric, to_json({'metric': metric, 'value': value})
    FROM executive_summary
)
SELECT table_name, segment, measure,
       CASE WHEN measure NOT IN ('budget_recommendation', 'value')
           THEN (cells ->> measure)::DOUBLE END AS number_value,
       CASE WHEN measure IN ('budget_recommendation', 'value') THEN cells ->> measure END AS text_value
FROM (SELECT *, unnest(json_keys(cells)[2:]) AS measure FROM tables)
WHERE measure <> 'position'
