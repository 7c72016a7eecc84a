-- uses: export_numbers
SELECT row_number() OVER (ORDER BY file_name, line_no) AS ingest_order, file_name,
       f[1] AS user_id, f[2] AS ad_id, n[3] AS age, f[4] AS gender, f[5] AS location,
       f[6] AS ad_category, f[7] AS ad_platform, f[8] AS ad_type, n[9] AS impressions,
       n[10] AS clicks, n[11] AS conversion, f[12] AS day_of_week, f[13] AS device_type,
       score AS engagement_score
FROM export_numbers
WHERE bad_number IS NULL
