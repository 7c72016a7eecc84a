-- uses: profile_shape, profile_nulls
WITH numbers AS (
    SELECT unnest(['age', 'impressions', 'clicks', 'conversion', 'engagement_score']) AS column_name,
           unnest([age, impressions, clicks, conversion, engagement_score]::DOUBLE[]) AS value
    FROM priced_rows
), figures AS (
    SELECT column_name, avg(value) AS mean_value, stddev_samp(value) AS stddev_value,
           min(value) AS min_value, quantile_cont(value, 0.25) AS p25,
           quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
           max(value) AS max_value
    FROM numbers
    GROUP BY column_name
)
SELECT profile_shape.*, missing_count, row_count - missing_count AS value_count,
       figures.* EXCLUDE (column_name)
FROM profile_shape JOIN profile_nulls USING (column_name) LEFT JOIN figures USING (column_name)
