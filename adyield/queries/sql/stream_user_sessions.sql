-- uses: priced_cents
WITH gaps AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time)
               + INTERVAL 30 MINUTE AS after_gap
    FROM priced_cents
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY user_id ORDER BY event_time) AS session_no
    FROM gaps
)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*) AS row_count, coalesce(sum(clicks), 0)::BIGINT AS clicks,
       sum(conversions)::BIGINT AS conversions, sum(spend_cents) / 100 AS spend,
       sum(revenue_cents) / 100 AS revenue
FROM numbered
GROUP BY user_id, session_no
