WITH shown AS (
    SELECT * FROM ad_interactions
    WHERE user_id IS NOT NULL AND ad_id IS NOT NULL AND event_time IS NOT NULL AND impressions > 0
    QUALIFY row_number() OVER (PARTITION BY user_id, ad_id, event_time ORDER BY ingest_order) = 1
)
SELECT ad_id, count(DISTINCT user_id) AS reach, count(*) AS showings,
       sum(impressions)::BIGINT AS impressions, showings / reach AS avg_frequency,
       count(DISTINCT user_id) FILTER (frequency >= 3) AS reach_3_plus,
       max(frequency) AS max_frequency
FROM (SELECT *, count(*) OVER (PARTITION BY user_id, ad_id) AS frequency FROM shown)
GROUP BY ad_id
