-- uses: silver_cents
SELECT concat_ws(',', if(grouping(ad_platform) = 0, 'ad_platform', NULL),
                      if(grouping(age_group) = 0, 'age_group', NULL),
                      if(grouping(device_type) = 0, 'device_type', NULL),
                      if(grouping(day_of_week) = 0, 'day_of_week', NULL)) AS grouped_by,
       ad_platform, age_group, device_type, day_of_week, count(*) AS row_count,
       count(DISTINCT user_id) AS users, sum(conversions)::BIGINT AS conversions,
       sum(spend_cents) / 100 AS spend, sum(revenue_cents) / 100 AS revenue,
       round_even(sum(roi_cents) / count(roi_cents), 0) / 100 + 0 AS avg_roi
FROM silver_cents
GROUP BY CUBE (ad_platform, age_group, device_type, day_of_week)
HAVING count(*) > 0
   AND (grouping(ad_platform) = 1 OR ad_platform IS NOT NULL)
   AND (grouping(device_type) = 1 OR device_type IS NOT NULL)
   AND (grouping(day_of_week) = 1 OR day_of_week IS NOT NULL)
