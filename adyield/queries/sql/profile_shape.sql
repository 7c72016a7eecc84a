SELECT unnest(range(1, 18))::INT AS position,
       unnest(['user_id', 'ad_id', 'age', 'gender', 'location', 'ad_category', 'ad_platform',
               'ad_type', 'impressions', 'clicks', 'conversion', 'day_of_week', 'device_type',
               'engagement_score', 'event_time', 'received_at', 'landing_url']) AS column_name,
       unnest(['string', 'string', 'bigint', 'string', 'string', 'string', 'string',
               'string', 'bigint', 'bigint', 'bigint', 'string', 'string',
               'double', 'timestamp_ntz', 'timestamp_ntz', 'string']) AS data_type,
       row_count, 17 AS column_count
FROM (SELECT count(*) AS row_count FROM ad_interactions)
