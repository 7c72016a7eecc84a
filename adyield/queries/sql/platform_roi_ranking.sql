-- uses: silver_cents
SELECT row_number() OVER (ORDER BY mean_roi DESC NULLS LAST, ad_platform)::INT AS position, *
FROM (
    SELECT ad_platform, sum(roi_cents) / (count(roi_cents) * 100) AS mean_roi
    FROM silver_cents
    WHERE ad_platform IS NOT NULL
    GROUP BY ad_platform
)
