-- uses: silver_job
WITH returns AS (
    SELECT ad_platform, roi_percentage AS roi, amount_spent,
           quantile_cont(roi_percentage, 0.99) OVER (PARTITION BY ad_platform) AS cap
    FROM silver_job
    WHERE ad_platform IS NOT NULL AND roi_percentage IS NOT NULL
)
SELECT ad_platform, count(*) AS row_count, avg(roi) AS mean_roi,
       quantile_cont(roi, 0.5) AS median_roi, max(cap) AS p99_roi,
       avg(least(roi, cap)) AS capped_mean_roi, avg(roi) FILTER (amount_spent > 0) AS paid_mean_roi
FROM returns
GROUP BY ad_platform
