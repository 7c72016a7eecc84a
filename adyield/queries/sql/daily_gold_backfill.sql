-- uses: platform_days, priced_cents
WITH early AS (
    SELECT * FROM priced_cents
    WHERE received_at < TIMESTAMP '2025-03-31'
    QUALIFY row_number() OVER (PARTITION BY user_id, ad_id ORDER BY ingest_order) = 1
), first_build AS (
    SELECT event_time::DATE AS event_date, titled AS ad_platform,
           [count(*), sum(conversions), sum(spend_cents), sum(revenue_cents)] AS figures
    FROM early JOIN title_cased ON spelling = early.ad_platform
    WHERE age BETWEEN 18 AND 100 AND impressions > 0 AND clicks BETWEEN 0 AND impressions
    GROUP BY event_date, titled
)
SELECT event_date, ad_platform, row_count, conversions, spend_cents / 100 AS spend,
       revenue_cents / 100 AS revenue,
       figures IS DISTINCT FROM [row_count, conversions, spend_cents, revenue_cents] AS revised
FROM platform_days LEFT JOIN first_build USING (event_date, ad_platform)
