WITH checked AS (
    SELECT received_at::DATE AS received_date,
           unnest(['missing_id', 'bad_age', 'no_impressions', 'bad_clicks', 'bad_conversion',
                   'bad_engagement', 'late']) AS rule_name,
           unnest([user_id IS NULL OR ad_id IS NULL,
                   age IS NULL OR age < 18 OR age > 100,
                   impressions IS NULL OR impressions <= 0,
                   clicks IS NULL OR clicks < 0 OR clicks > impressions,
                   conversion IS NULL OR conversion < 0,
                   engagement_score IS NULL OR engagement_score NOT BETWEEN 0 AND 1,
                   received_at > event_time + INTERVAL 24 HOUR]) AS failed
    FROM ad_interactions
), days AS (
    SELECT received_date, rule_name, count(*) AS row_count, count(*) FILTER (failed) AS failed_rows
    FROM checked
    GROUP BY received_date, rule_name
)
SELECT *, failed_rows / row_count AS failed_share,
       failed_rows >= 10
           AND failed_rows * sum(row_count) OVER rule > 2 * row_count * sum(failed_rows) OVER rule
           AS alert
FROM days
WINDOW rule AS (PARTITION BY rule_name)
