-- uses: gold_publish
WITH tables (table_name, gold_folder, names) AS (
    VALUES ('platform_performance', 'platform_performance',
            ['ad_platform', 'total_campaigns', 'total_impressions', 'total_clicks',
             'total_conversions', 'total_spend', 'total_revenue', 'avg_ctr', 'avg_conversion_rate',
             'avg_cpc', 'avg_cpa', 'avg_roi', 'avg_roas', 'total_profit', 'avg_engagement',
             'avg_quality_score', 'budget_recommendation', 'suggested_budget_allocation_pct']),
           ('age_performance', 'age_group_performance',
            ['age_group', 'campaigns', 'conversions', 'spend', 'revenue', 'avg_roi',
             'avg_conversion_rate']),
           ('gender_performance', 'gender_performance',
            ['gender', 'campaigns', 'conversions', 'spend', 'revenue', 'avg_roi', 'avg_engagement']),
           ('location_performance', 'location_performance',
            ['location', 'campaigns', 'conversions', 'spend', 'revenue', 'avg_roi']),
           ('device_performance', 'device_performance',
            ['device_type', 'campaigns', 'total_clicks', 'total_conversions', 'total_spend',
             'total_revenue', 'avg_ctr', 'avg_conversion_rate', 'avg_roi']),
           ('day_performance', 'day_of_week_performance',
            ['day_of_week', 'campaigns', 'total_clicks', 'total_conversions', 'total_spend',
             'total_revenue', 'avg_roi', 'avg_engagement']),
           ('category_performance', 'category_performance',
            ['ad_category', 'campaigns', 'conversions', 'spend', 'revenue', 'avg_roi',
             'avg_quality_score']),
           ('ad_type_performance', 'ad_type_performance',
            ['ad_type', 'campaigns', 'total_clicks', 'total_conversions', 'avg_ctr',
             'avg_conversion_rate', 'avg_roi']),
           ('executive_summary', 'executive_summary', ['metric', 'value'])
)
SELECT table_name, gold_folder, position, column_name,
       CASE WHEN position = 1 OR column_name IN ('value', 'budget_recommendation') THEN 'string'
            WHEN column_name = 'avg_engagement' THEN 'decimal(10,4)'
            WHEN column_name = 'suggested_budget_allocation_pct' THEN 'decimal(5,1)'
            WHEN starts_with(column_name, 'avg_') THEN 'decimal(10,2)'
            WHEN regexp_matches(column_name, 'spend|revenue|profit') THEN 'decimal(18,2)'
            ELSE 'bigint'
       END AS data_type,
       (SELECT row_count FROM gold_publish g WHERE g.table_name = gold_folder) AS row_count
FROM (
    SELECT *, generate_subscripts(names, 1)::INT AS position, unnest(names) AS column_name FROM tables
)
