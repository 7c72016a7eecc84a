-- uses: priced_rows
WITH texts AS (
    SELECT *,
           list_transform([user_id, ad_id, gender, location, ad_category, ad_platform, ad_type,
                           day_of_week, device_type, landing_url], lambda t:
               if(t IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'), NULL, t)) AS t
    FROM priced_rows
)
SELECT * EXCLUDE (t) REPLACE (
    t[1] AS user_id, t[2] AS ad_id, t[3] AS gender, t[4] AS location, t[5] AS ad_category,
    t[6] AS ad_platform, t[7] AS ad_type, t[8] AS day_of_week, t[9] AS device_type,
    t[10] AS landing_url)
FROM texts
