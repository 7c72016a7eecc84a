-- uses: silver_cents
WITH days AS (
    SELECT ad_platform, ad_category, sum(spend_cents) / 100 AS spend,
           sum(revenue_cents) / 100 AS revenue
    FROM silver_cents
    WHERE ad_platform IS NOT NULL AND ad_category IS NOT NULL AND event_time IS NOT NULL
    GROUP BY ad_platform, ad_category, event_time::DATE
    HAVING spend > 0 AND revenue > 0
)
SELECT ad_platform, ad_category, count(*) AS day_count,
       regr_intercept(ln(revenue), ln(spend)) AS intercept,
       regr_slope(ln(revenue), ln(spend)) AS elasticity,
       pow(corr(ln(revenue), ln(spend)), 2) AS r_squared
FROM days
GROUP BY ad_platform, ad_category
HAVING count(*) >= 5 AND count(DISTINCT spend) > 1 AND count(DISTINCT revenue) > 1
