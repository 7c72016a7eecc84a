-- uses: silver_cents
SELECT unnest(['ad_platform', 'age_group', 'gender', 'location', 'device_type', 'day_of_week',
               'ad_category', 'ad_type']) AS dimension,
       unnest([ad_platform, age_group, gender, location, device_type, day_of_week,
               ad_category, ad_type]) AS segment,
       *
FROM silver_cents
