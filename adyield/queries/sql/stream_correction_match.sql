SELECT correction_id, issued_at, ingest_order, event_time, c.clicks - r.clicks AS click_change,
       c.conversion - r.conversion AS conversion_change
FROM ad_corrections c
LEFT JOIN ad_interactions r ON r.user_id = c.user_id AND r.ad_id = c.ad_id
    AND event_time BETWEEN issued_at - INTERVAL 168 HOUR AND issued_at
WHERE change_type = 'upsert'
QUALIFY row_number() OVER (PARTITION BY correction_id ORDER BY event_time DESC, ingest_order) = 1
