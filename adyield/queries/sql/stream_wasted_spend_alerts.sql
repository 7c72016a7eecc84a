-- uses: priced_cents
SELECT ad_id, window_start, window_start + INTERVAL 24 HOUR AS window_end, count(*) AS row_count,
       coalesce(sum(clicks), 0)::BIGINT AS clicks, sum(spend_cents) / 100 AS spend
FROM (
    SELECT *, time_bucket(INTERVAL 6 HOUR, event_time) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM priced_cents
    WHERE ad_id IS NOT NULL AND event_time IS NOT NULL
)
GROUP BY ad_id, window_start
HAVING sum(spend_cents) > 5000 AND max(conversions) <= 0
