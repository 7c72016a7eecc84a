-- uses: silver_cents
SELECT ad_platform, coalesce(roi_category, 'Unbanded') AS roi_category,
       coalesce(performance_category, 'Unbanded') AS performance_category,
       coalesce(spending_tier, 'Unbanded') AS spending_tier,
       count(*) AS row_count, sum(spend_cents) / 100 AS spend, sum(revenue_cents) / 100 AS revenue,
       count(*) / sum(count(*)) OVER platform AS row_share,
       sum(spend_cents) / nullif(sum(sum(spend_cents)) OVER platform, 0) AS spend_share
FROM silver_cents
WHERE ad_platform IS NOT NULL
GROUP BY 1, 2, 3, 4
WINDOW platform AS (PARTITION BY ad_platform)
