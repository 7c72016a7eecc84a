WITH shown AS (
    SELECT * FROM ad_interactions
    WHERE user_id IS NOT NULL AND ad_id IS NOT NULL AND ad_type IS NOT NULL
      AND event_time IS NOT NULL AND impressions > 0 AND clicks BETWEEN 0 AND impressions
    QUALIFY row_number() OVER (PARTITION BY user_id, ad_id, event_time ORDER BY ingest_order) = 1
), numbered AS (
    SELECT *, least(row_number() OVER (PARTITION BY user_id, ad_id ORDER BY event_time), 10)::INT
               AS showing_no
    FROM shown
), steps AS (
    SELECT ad_type, showing_no, count(*) AS showings, sum(impressions)::BIGINT AS impressions,
           sum(clicks)::BIGINT AS clicks, coalesce(sum(conversion), 0)::BIGINT AS conversions,
           sum(clicks) / sum(impressions) AS click_rate
    FROM numbered
    GROUP BY ad_type, showing_no
)
SELECT s.*, s.click_rate / nullif(f.click_rate, 0) AS rate_vs_first
FROM steps s LEFT JOIN steps f ON f.ad_type = s.ad_type AND f.showing_no = 1
