-- uses: export_fields
WITH kinds AS (
    SELECT position,
           CASE WHEN t IS NULL THEN 'null'
                WHEN regexp_full_match(t, ' *[+-]?[0-9]+ *')
                     AND try_cast(trim(t) AS BIGINT) IS NOT NULL THEN 'whole'
                WHEN regexp_full_match(t, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                     AND isfinite(try_cast(trim(t) AS DOUBLE)) THEN 'decimal'
                ELSE 'text'
           END AS kind
    FROM (SELECT unnest(range(1, 15)) AS position, unnest(f) AS t FROM export_fields)
), names AS (
    SELECT unnest(range(1, 15))::INT AS position,
           unnest(['user_id', 'ad_id', 'age', 'gender', 'location', 'ad_category', 'ad_platform',
                   'ad_type', 'impressions', 'clicks', 'conversion', 'day_of_week', 'device_type',
                   'engagement_score']) AS column_name
)
SELECT names.position, column_name,
       count(*) FILTER (kind = 'null') AS null_values,
       count(*) FILTER (kind = 'whole') AS whole_values,
       count(*) FILTER (kind = 'decimal') AS decimal_values,
       count(*) FILTER (kind = 'text') AS text_values,
       CASE WHEN text_values > 0 OR whole_values + decimal_values = 0 THEN 'string'
            WHEN decimal_values > 0 THEN 'double' ELSE 'bigint'
       END AS inferred_type
FROM names LEFT JOIN kinds ON kinds.position = names.position
GROUP BY names.position, column_name
