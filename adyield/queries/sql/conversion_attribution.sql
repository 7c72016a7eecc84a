-- uses: touches
WITH paths AS (
    SELECT t.ad_platform, c.conversions, count(*) OVER path AS length,
           row_number() OVER (path ORDER BY t.event_time, t.ingest_order) AS place
    FROM touches c
    JOIN touches t ON t.user_id = c.user_id AND t.event_time >= c.event_time - INTERVAL 168 HOUR
        AND (t.event_time, t.ingest_order) <= (c.event_time, c.ingest_order)
    WHERE c.conversions > 0
    WINDOW path AS (PARTITION BY c.ingest_order)
)
SELECT ad_platform, touches,
       coalesce(sum(conversions) FILTER (place = length), 0)::BIGINT AS last_touch,
       coalesce(sum(conversions) FILTER (place = 1), 0)::BIGINT AS first_touch,
       coalesce(sum(conversions / length), 0) AS equal_share
FROM (SELECT ad_platform, count(*) AS touches FROM touches GROUP BY ad_platform)
LEFT JOIN paths USING (ad_platform)
GROUP BY ad_platform, touches
