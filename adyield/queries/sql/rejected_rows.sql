-- uses: first_rows
SELECT r.ingest_order, r.user_id, r.ad_id, r.amount_spent,
       CASE WHEN r.ingest_order > f.ingest_order THEN 'duplicate'
            WHEN r.age IS NULL OR r.age < 18 OR r.age > 100 THEN 'bad_age'
            WHEN r.impressions IS NULL OR r.impressions <= 0 THEN 'no_impressions'
            WHEN r.clicks IS NULL OR r.clicks > r.impressions THEN 'bad_clicks'
            WHEN r.clicks < 0 THEN 'negative_spend'
       END AS reason,
       CASE WHEN reason = 'duplicate' THEN f.ingest_order END AS first_ingest_order,
       CASE WHEN reason = 'duplicate' THEN r.impressions IS DISTINCT FROM f.impressions
           OR r.clicks IS DISTINCT FROM f.clicks OR r.conversion IS DISTINCT FROM f.conversion
       END AS counts_differ
FROM priced_rows r
JOIN first_rows f ON r.user_id IS NOT DISTINCT FROM f.user_id AND r.ad_id IS NOT DISTINCT FROM f.ad_id
WHERE reason IS NOT NULL
